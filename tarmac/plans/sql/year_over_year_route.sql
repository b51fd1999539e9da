SELECT origin_airport_id, dest_airport_id, month,
    count(*) FILTER (WHERE year = 2023)::BIGINT AS flights_2023,
    count(*) FILTER (WHERE year = 2024)::BIGINT AS flights_2024,
    100.0::DOUBLE * count(*) FILTER (WHERE year = 2023 AND arr_del15 = 0) / nullif(count(arr_del15) FILTER (WHERE year = 2023), 0) AS on_time_pct_2023,
    100.0::DOUBLE * count(*) FILTER (WHERE year = 2024 AND arr_del15 = 0) / nullif(count(arr_del15) FILTER (WHERE year = 2024), 0) AS on_time_pct_2024,
    on_time_pct_2024 - on_time_pct_2023 AS change_pct
FROM normalized WHERE year IN (2023, 2024) GROUP BY origin_airport_id, dest_airport_id, month
