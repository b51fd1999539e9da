WITH hub AS (SELECT origin_airport_id FROM normalized GROUP BY origin_airport_id ORDER BY count(*) DESC, origin_airport_id LIMIT 1)
SELECT origin_airport_id, day_of_week, crs_dep_hour, count(*)::BIGINT AS flights, avg(dep_delay_new) AS avg_dep_delay,
    100.0::DOUBLE * count(*) FILTER (WHERE dep_del15 = 1) / nullif(count(dep_del15), 0) AS dep_delayed_pct
FROM normalized WHERE origin_airport_id = (SELECT origin_airport_id FROM hub) GROUP BY ALL
