WITH d AS (
    SELECT try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') AS d, landed_at FROM ontime_rows
    WHERE regexp_full_match(fl_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} (AM|PM)'))
SELECT year(d)::INTEGER AS year, month(d)::INTEGER AS month, count(*)::BIGINT AS rows,
    count(*) FILTER (WHERE (timezone('UTC', landed_at)::DATE - d::DATE) > 60)::BIGINT AS late_rows,
    100.0::DOUBLE * count(*) FILTER (WHERE (timezone('UTC', landed_at)::DATE - d::DATE) > 60) / count(*) AS late_pct,
    max(timezone('UTC', landed_at)::DATE - d::DATE)::INTEGER AS max_lag_days
FROM d WHERE d IS NOT NULL GROUP BY ALL
