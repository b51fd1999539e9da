WITH per AS (
    SELECT op_unique_carrier, count(*)::BIGINT AS flights, 100.0::DOUBLE * count(*) FILTER (WHERE arr_del15 = 0) / nullif(count(arr_del15), 0) AS on_time_pct, avg(arr_delay_new) AS avg_arr_delay
    FROM normalized GROUP BY op_unique_carrier)
SELECT p.*,
    (CASE WHEN on_time_pct IS NOT NULL THEN 1 + (SELECT count(*) FROM per q WHERE q.on_time_pct > p.on_time_pct) END)::INTEGER AS best_rank,
    (CASE WHEN on_time_pct IS NOT NULL THEN 1 + (SELECT count(*) FROM per q WHERE q.on_time_pct < p.on_time_pct) END)::INTEGER AS worst_rank
FROM per p
