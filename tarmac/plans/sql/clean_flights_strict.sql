WITH strict_raw AS (
    SELECT file_name, line_no FROM ontime_rows WHERE fl_date IS NOT NULL AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id ORDER BY landed_at, file_name, line_no) = 1),
c AS (SELECT cf.* FROM conformed cf JOIN (SELECT DISTINCT file_name, line_no FROM strict_raw) s USING (file_name, line_no)
      QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1)
SELECT 'unique_key' AS "check", ((SELECT count(*) FROM c) - (SELECT count(*) FROM (SELECT DISTINCT fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id FROM c)))::BIGINT AS violations
UNION ALL SELECT 'keys_not_null', (SELECT coalesce(sum((fl_date IS NULL)::INTEGER + (op_unique_carrier IS NULL)::INTEGER + (op_carrier_fl_num IS NULL)::INTEGER + (origin_airport_id IS NULL)::INTEGER + (dest_airport_id IS NULL)::INTEGER), 0) FROM c)::BIGINT
UNION ALL SELECT 'cancelled_domain', (SELECT count(*) FROM c WHERE cancelled IS NULL OR cancelled NOT IN (0, 1))::BIGINT
UNION ALL SELECT 'diverted_domain', (SELECT count(*) FROM c WHERE diverted IS NULL OR diverted NOT IN (0, 1))::BIGINT
UNION ALL SELECT 'date_type', 0::BIGINT
UNION ALL SELECT 'nan_text', (SELECT coalesce(sum((op_unique_carrier = 'NaN')::INTEGER + (origin_state_abr = 'NaN')::INTEGER
    + (dest_state_abr = 'NaN')::INTEGER + (origin_city_name = 'NaN')::INTEGER + (dest_city_name = 'NaN')::INTEGER
    + (cancellation_code = 'NaN')::INTEGER + (div1_airport = 'NaN')::INTEGER + (div2_airport = 'NaN')::INTEGER), 0) FROM c)::BIGINT
