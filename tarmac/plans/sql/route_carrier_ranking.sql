WITH per AS (
    SELECT origin_airport_id, dest_airport_id, op_unique_carrier, count(*)::BIGINT AS flights, 100.0::DOUBLE * count(*) FILTER (WHERE arr_del15 = 0) / nullif(count(arr_del15), 0) AS on_time_pct
    FROM normalized GROUP BY ALL)
SELECT p.*, (CASE WHEN on_time_pct IS NOT NULL THEN 1 + (SELECT count(*) FROM per q WHERE q.origin_airport_id = p.origin_airport_id AND q.dest_airport_id = p.dest_airport_id AND q.on_time_pct > p.on_time_pct) END)::INTEGER AS route_rank
FROM per p
