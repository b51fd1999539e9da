SELECT origin_airport_id, floor(CASE WHEN crs_dep_time = 2400 THEN 0 ELSE crs_dep_time END / 100)::INTEGER AS crs_dep_hour,
    count(*)::BIGINT AS flights,
    avg(taxi_out) AS avg_taxi_out,
    quantile_disc(taxi_out, 0.9) AS p90_taxi_out
FROM cleaned_ordered JOIN (SELECT DISTINCT file_name, line_no, taxi_out FROM ontime_rows) USING (file_name, line_no)
WHERE cancelled <> 1 AND taxi_out IS NOT NULL AND NOT isnan(taxi_out)
GROUP BY ALL
