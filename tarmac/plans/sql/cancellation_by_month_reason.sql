SELECT c.year, c.month, c.cancellation_code, l.description AS reason, c.cancelled,
    100.0::DOUBLE * c.cancelled / sum(c.cancelled) OVER (PARTITION BY c.year, c.month) AS share_pct
FROM (SELECT year, month, cancellation_code, count(*)::BIGINT AS cancelled FROM normalized WHERE cancelled = 1 GROUP BY ALL) c
LEFT JOIN (SELECT DISTINCT code, description FROM code_tables WHERE lookup = 'CANCELLATION') l ON c.cancellation_code = l.code
