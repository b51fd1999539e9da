SELECT op_unique_carrier, count(*)::BIGINT AS cancelled,
    count(dep_delay_new)::BIGINT AS with_dep_delay, count(dep_del15)::BIGINT AS with_dep_flag,
    count(*) FILTER (WHERE dep_delay_new IS NOT NULL OR arr_delay_new IS NOT NULL OR dep_del15 IS NOT NULL OR arr_del15 IS NOT NULL)::BIGINT AS with_any_delay
FROM cleaned WHERE cancelled = 1 GROUP BY op_unique_carrier
