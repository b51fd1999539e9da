WITH flown AS (SELECT * FROM normalized WHERE cancelled = 0),
long AS (
    SELECT time_bucket, 'carrier' AS cause, coalesce(sum(carrier_delay), 0)::DOUBLE AS minutes FROM flown GROUP BY time_bucket
    UNION ALL SELECT time_bucket, 'weather', coalesce(sum(weather_delay), 0)::DOUBLE FROM flown GROUP BY time_bucket
    UNION ALL SELECT time_bucket, 'nas', coalesce(sum(nas_delay), 0)::DOUBLE FROM flown GROUP BY time_bucket
    UNION ALL SELECT time_bucket, 'security', coalesce(sum(security_delay), 0)::DOUBLE FROM flown GROUP BY time_bucket
    UNION ALL SELECT time_bucket, 'late_aircraft', coalesce(sum(late_aircraft_delay), 0)::DOUBLE FROM flown GROUP BY time_bucket)
SELECT time_bucket, cause, minutes,
    100.0::DOUBLE * minutes / nullif(sum(minutes) OVER (PARTITION BY time_bucket), 0) AS share_pct
FROM long
