WITH f AS (SELECT * FROM cleaned WHERE cancelled = 0)
SELECT 'dep' AS direction, 'flag1_under15' AS kind, count(*) FILTER (WHERE dep_del15 = 1 AND dep_delay_new < 15)::BIGINT AS rows FROM f
UNION ALL SELECT 'dep', 'flag0_over15', count(*) FILTER (WHERE dep_del15 = 0 AND dep_delay_new > 15)::BIGINT FROM f
UNION ALL SELECT 'dep', 'flag0_at15', count(*) FILTER (WHERE dep_del15 = 0 AND dep_delay_new = 15)::BIGINT FROM f
UNION ALL SELECT 'arr', 'flag1_under15', count(*) FILTER (WHERE arr_del15 = 1 AND arr_delay_new < 15)::BIGINT FROM f
UNION ALL SELECT 'arr', 'flag0_over15', count(*) FILTER (WHERE arr_del15 = 0 AND arr_delay_new > 15)::BIGINT FROM f
UNION ALL SELECT 'arr', 'flag0_at15', count(*) FILTER (WHERE arr_del15 = 0 AND arr_delay_new = 15)::BIGINT FROM f
