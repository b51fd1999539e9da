SELECT origin_airport_id, dest_airport_id, op_unique_carrier, year, month, day_of_week, time_bucket,
    count(*)::BIGINT AS flights,
    count(*) FILTER (WHERE cancelled = 1)::BIGINT AS cancelled_flights,
    count(dep_delay_new)::BIGINT AS dep_known,
    coalesce(sum(dep_delay_new), 0)::DOUBLE AS dep_minutes,
    count(arr_delay_new)::BIGINT AS arr_known,
    coalesce(sum(arr_delay_new), 0)::DOUBLE AS arr_minutes,
    count(dep_del15)::BIGINT AS dep_flagged,
    count(*) FILTER (WHERE dep_del15 = 1)::BIGINT AS dep_late,
    count(arr_del15)::BIGINT AS arr_flagged,
    count(*) FILTER (WHERE arr_del15 = 0)::BIGINT AS arr_on_time
FROM normalized GROUP BY ALL
