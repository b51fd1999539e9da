SELECT 'before_fix' AS stage, 'crs_dep_hour' AS column_name, min(floor(crs_dep_time / 100))::INTEGER AS min_value, max(floor(crs_dep_time / 100))::INTEGER AS max_value FROM cleaned
UNION ALL SELECT 'before_fix', 'crs_arr_hour', min(floor(crs_arr_time / 100))::INTEGER, max(floor(crs_arr_time / 100))::INTEGER FROM cleaned
UNION ALL SELECT 'before_fix', 'dep_hour', min(floor(dep_time / 100))::INTEGER, max(floor(dep_time / 100))::INTEGER FROM cleaned
UNION ALL SELECT 'before_fix', 'arr_hour', min(floor(arr_time / 100))::INTEGER, max(floor(arr_time / 100))::INTEGER FROM cleaned
UNION ALL SELECT 'after_fix', 'crs_dep_hour', min(crs_dep_hour), max(crs_dep_hour) FROM normalized
UNION ALL SELECT 'after_fix', 'crs_arr_hour', min(crs_arr_hour), max(crs_arr_hour) FROM normalized
UNION ALL SELECT 'after_fix', 'dep_hour', min(dep_hour), max(dep_hour) FROM normalized
UNION ALL SELECT 'after_fix', 'arr_hour', min(arr_hour), max(arr_hour) FROM normalized
