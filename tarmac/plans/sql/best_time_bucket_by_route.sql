SELECT origin_airport_id, dest_airport_id, time_bucket, arrived, on_time_pct
FROM (SELECT origin_airport_id, dest_airport_id, time_bucket, count(arr_del15)::BIGINT AS arrived, 100.0::DOUBLE * count(*) FILTER (WHERE arr_del15 = 0) / nullif(count(arr_del15), 0) AS on_time_pct
      FROM normalized WHERE time_bucket IS NOT NULL GROUP BY ALL HAVING count(arr_del15) >= 20)
QUALIFY row_number() OVER (PARTITION BY origin_airport_id, dest_airport_id ORDER BY on_time_pct DESC, time_bucket) = 1
