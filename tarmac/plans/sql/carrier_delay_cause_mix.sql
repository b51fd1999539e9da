WITH flown AS (SELECT * FROM normalized WHERE cancelled = 0),
long AS (
    SELECT op_unique_carrier, year, month, 'carrier' AS cause, coalesce(sum(carrier_delay), 0)::DOUBLE AS minutes FROM flown GROUP BY ALL
    UNION ALL SELECT op_unique_carrier, year, month, 'weather', coalesce(sum(weather_delay), 0)::DOUBLE FROM flown GROUP BY ALL
    UNION ALL SELECT op_unique_carrier, year, month, 'nas', coalesce(sum(nas_delay), 0)::DOUBLE FROM flown GROUP BY ALL
    UNION ALL SELECT op_unique_carrier, year, month, 'security', coalesce(sum(security_delay), 0)::DOUBLE FROM flown GROUP BY ALL
    UNION ALL SELECT op_unique_carrier, year, month, 'late_aircraft', coalesce(sum(late_aircraft_delay), 0)::DOUBLE FROM flown GROUP BY ALL)
SELECT op_unique_carrier, year, month, cause, minutes,
    100.0::DOUBLE * minutes / nullif(sum(minutes) OVER (PARTITION BY op_unique_carrier, year, month), 0) AS share_pct
FROM long
