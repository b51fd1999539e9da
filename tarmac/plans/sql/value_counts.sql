SELECT 'div_airport_landings' AS column_name, div_airport_landings::VARCHAR AS value, count(*)::BIGINT AS rows
FROM ontime_rows WHERE div_airport_landings IS NOT NULL GROUP BY div_airport_landings
UNION ALL SELECT 'time_bucket', time_bucket, count(*)::BIGINT FROM normalized WHERE time_bucket IS NOT NULL GROUP BY time_bucket
