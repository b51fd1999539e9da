WITH lines AS (
    SELECT file_name, line_no, count(*) AS copies, any_value(landed_at) AS landed_at,
        any_value(fl_date) AS fl_date, any_value(op_unique_carrier) AS op_unique_carrier, any_value(op_carrier_fl_num) AS op_carrier_fl_num,
        any_value(origin_airport_id) AS origin_airport_id, any_value(dest_airport_id) AS dest_airport_id
    FROM conformed GROUP BY file_name, line_no),
kept AS (SELECT file_name, line_no FROM lines WHERE fl_date IS NOT NULL AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id ORDER BY landed_at, file_name, line_no) = 1),
fate AS (SELECT l.file_name, l.line_no, l.copies,
            CASE WHEN NOT (l.fl_date IS NOT NULL AND l.op_unique_carrier IS NOT NULL AND l.op_carrier_fl_num IS NOT NULL AND l.origin_airport_id IS NOT NULL AND l.dest_airport_id IS NOT NULL) THEN 'null_key'
                 WHEN k.file_name IS NULL THEN 'duplicate_key' END AS reason
         FROM lines l LEFT JOIN kept k USING (file_name, line_no))
SELECT file_name, line_no, reason, 1::BIGINT AS rows FROM fate WHERE reason IS NOT NULL
UNION ALL SELECT file_name, line_no, 'duplicate_line', (copies - 1)::BIGINT FROM fate WHERE copies > 1
