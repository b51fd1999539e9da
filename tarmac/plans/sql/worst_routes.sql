SELECT (row_number() OVER (ORDER BY avg_arr_delay DESC, origin_airport_id, dest_airport_id))::INTEGER AS rank, *
FROM (SELECT origin_airport_id, dest_airport_id, count(*)::BIGINT AS flights, count(arr_delay_new)::BIGINT AS arrived,
        avg(arr_delay_new) AS avg_arr_delay, 100.0::DOUBLE * count(*) FILTER (WHERE arr_del15 = 0) / nullif(count(arr_del15), 0) AS on_time_pct
      FROM normalized GROUP BY ALL HAVING count(arr_delay_new) >= 100)
ORDER BY rank LIMIT 10
