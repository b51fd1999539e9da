WITH per AS (SELECT origin_airport_id, op_unique_carrier, count(*)::BIGINT AS flights FROM normalized GROUP BY ALL)
SELECT origin_airport_id, op_unique_carrier, flights,
    100.0::DOUBLE * flights / sum(flights) OVER (PARTITION BY origin_airport_id) AS share_pct
FROM per
