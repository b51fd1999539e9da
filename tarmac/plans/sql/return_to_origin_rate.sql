SELECT origin_airport_id, count(*)::BIGINT AS flights,
    count(*) FILTER (WHERE div_airport_landings = 9)::BIGINT AS returned,
    100.0::DOUBLE * count(*) FILTER (WHERE div_airport_landings = 9) / count(*) AS returned_pct
FROM normalized GROUP BY origin_airport_id
