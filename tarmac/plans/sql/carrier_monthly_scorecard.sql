WITH per AS (
    SELECT op_unique_carrier, year, month, count(*)::BIGINT AS flights, 100.0::DOUBLE * count(*) FILTER (WHERE arr_del15 = 0) / nullif(count(arr_del15), 0) AS on_time_pct,
        avg(arr_delay_new) AS avg_arr_delay, 100.0::DOUBLE * count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancelled_pct
    FROM normalized GROUP BY ALL)
SELECT p.*, (CASE WHEN on_time_pct IS NOT NULL THEN 1 + (SELECT count(*) FROM per q WHERE q.year = p.year AND q.month = p.month AND q.on_time_pct > p.on_time_pct) END)::INTEGER AS month_rank
FROM per p
