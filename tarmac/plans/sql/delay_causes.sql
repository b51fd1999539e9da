WITH flown AS (SELECT * FROM normalized WHERE cancelled = 0),
long AS (
    SELECT 'carrier' AS cause, coalesce(sum(carrier_delay), 0)::DOUBLE AS minutes, count(*) FILTER (WHERE carrier_delay > 0)::BIGINT AS flights_with_cause FROM flown
    UNION ALL SELECT 'weather', coalesce(sum(weather_delay), 0)::DOUBLE, count(*) FILTER (WHERE weather_delay > 0)::BIGINT FROM flown
    UNION ALL SELECT 'nas', coalesce(sum(nas_delay), 0)::DOUBLE, count(*) FILTER (WHERE nas_delay > 0)::BIGINT FROM flown
    UNION ALL SELECT 'security', coalesce(sum(security_delay), 0)::DOUBLE, count(*) FILTER (WHERE security_delay > 0)::BIGINT FROM flown
    UNION ALL SELECT 'late_aircraft', coalesce(sum(late_aircraft_delay), 0)::DOUBLE, count(*) FILTER (WHERE late_aircraft_delay > 0)::BIGINT FROM flown)
SELECT cause, minutes, 100.0::DOUBLE * minutes / nullif(sum(minutes) OVER (), 0) AS share_pct, flights_with_cause FROM long
