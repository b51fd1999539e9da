WITH g AS (
    SELECT origin_airport_id, dest_airport_id, op_unique_carrier, time_bucket,
        count(*)::BIGINT AS sample, count(*) FILTER (WHERE arr_del15 = 1) AS late
    FROM normalized WHERE arr_del15 IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(sample) OVER (PARTITION BY origin_airport_id, dest_airport_id)::BIGINT AS route_sample,
        sum(late) OVER (PARTITION BY origin_airport_id, dest_airport_id) AS route_late FROM g)
SELECT origin_airport_id, dest_airport_id, op_unique_carrier, time_bucket, sample, route_sample,
    CASE WHEN sample >= 30 THEN late::DOUBLE / sample ELSE route_late::DOUBLE / route_sample END AS likelihood,
    CASE WHEN sample >= 30 THEN 'group' ELSE 'route' END AS source
FROM r
