SELECT op_unique_carrier, count(*)::BIGINT AS flights,
    count(*) FILTER (WHERE diverted = 1)::BIGINT AS diverted,
    100.0::DOUBLE * count(*) FILTER (WHERE diverted = 1) / count(*) AS diverted_pct,
    count(*) FILTER (WHERE diverted = 1 AND div_reached_dest = 1)::BIGINT AS reached,
    100.0::DOUBLE * count(*) FILTER (WHERE diverted = 1 AND div_reached_dest = 1) / nullif(count(*) FILTER (WHERE diverted = 1), 0) AS reached_pct,
    avg(div_arr_delay) FILTER (WHERE diverted = 1) AS avg_div_arr_delay,
    avg(div_distance) FILTER (WHERE diverted = 1) AS avg_div_distance
FROM normalized GROUP BY op_unique_carrier
