WITH f AS (
    SELECT op_unique_carrier,
        CASE WHEN arr_delay_new IS NULL OR crs_arr_time IS NULL OR arr_time IS NULL THEN NULL
             WHEN arr_delay_new > 0 THEN arr_delay_new
             ELSE -(((floor(crs_arr_time / 100) * 60 + crs_arr_time % 100) - (floor(arr_time / 100) * 60 + arr_time % 100)) % 1440 + 1440) % 1440 END AS s
    FROM normalized),
g AS (SELECT op_unique_carrier, CASE WHEN s IS NOT NULL THEN least(12, greatest(-2, floor(s / 15))) END::INTEGER AS arr_delay_group FROM f),
c AS (SELECT op_unique_carrier, arr_delay_group, count(*)::BIGINT AS rows FROM g GROUP BY ALL)
SELECT c.op_unique_carrier, c.arr_delay_group, l.description, c.rows,
    100.0::DOUBLE * c.rows / sum(c.rows) OVER (PARTITION BY c.op_unique_carrier) AS share_pct
FROM c LEFT JOIN (SELECT DISTINCT code, description FROM code_tables WHERE lookup = 'ONTIME_DELAY_GROUPS') l ON c.arr_delay_group::VARCHAR = l.code
