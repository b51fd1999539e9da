SELECT op_unique_carrier, count(*)::BIGINT AS flights,
    count(*) FILTER (WHERE cancelled = 1)::BIGINT AS cancelled,
    100.0::DOUBLE * count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancelled_pct,
    count(*) FILTER (WHERE cancelled = 1 AND cancellation_code = 'A')::BIGINT AS carrier_cause,
    count(*) FILTER (WHERE cancelled = 1 AND cancellation_code = 'B')::BIGINT AS weather_cause,
    count(*) FILTER (WHERE cancelled = 1 AND cancellation_code = 'C')::BIGINT AS nas_cause,
    count(*) FILTER (WHERE cancelled = 1 AND cancellation_code = 'D')::BIGINT AS security_cause,
    count(*) FILTER (WHERE cancelled = 1 AND (cancellation_code IS NULL OR cancellation_code NOT IN ('A', 'B', 'C', 'D')))::BIGINT AS other_cause
FROM normalized GROUP BY op_unique_carrier
