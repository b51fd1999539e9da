WITH b AS (
    SELECT CASE WHEN cancelled = 1 THEN NULL ELSE dep_del15 END AS dep_del15,
           CASE WHEN cancelled = 1 THEN NULL ELSE dep_delay_new END AS dep_delay_new,
           CASE WHEN cancelled = 1 THEN NULL ELSE arr_del15 END AS arr_del15,
           CASE WHEN cancelled = 1 THEN NULL ELSE arr_delay_new END AS arr_delay_new
    FROM cleaned)
SELECT 'before_repair' AS stage, 'dep' AS direction, min(dep_delay_new) FILTER (WHERE dep_del15 = 1) AS min_late_minutes, max(dep_delay_new) FILTER (WHERE dep_del15 = 0) AS max_on_time_minutes FROM b
UNION ALL SELECT 'before_repair', 'arr', min(arr_delay_new) FILTER (WHERE arr_del15 = 1), max(arr_delay_new) FILTER (WHERE arr_del15 = 0) FROM b
UNION ALL SELECT 'after_repair', 'dep', min(dep_delay_new) FILTER (WHERE dep_del15 = 1), max(dep_delay_new) FILTER (WHERE dep_del15 = 0) FROM normalized
UNION ALL SELECT 'after_repair', 'arr', min(arr_delay_new) FILTER (WHERE arr_del15 = 1), max(arr_delay_new) FILTER (WHERE arr_del15 = 0) FROM normalized
