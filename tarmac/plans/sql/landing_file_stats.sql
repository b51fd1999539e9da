SELECT c.file_name, min(c.landed_at) AS landed_at, count(*)::BIGINT AS rows,
    count(DISTINCT c.line_no)::BIGINT AS distinct_lines,
    min(c.fl_date::DATE) AS min_flight_date, max(c.fl_date::DATE) AS max_flight_date,
    count(*) FILTER (WHERE c.raw_date IS NOT NULL AND c.fl_date IS NULL)::BIGINT AS bad_dates,
    count(*) FILTER (WHERE NOT (c.fl_date IS NOT NULL AND c.op_unique_carrier IS NOT NULL AND c.op_carrier_fl_num IS NOT NULL AND c.origin_airport_id IS NOT NULL AND c.dest_airport_id IS NOT NULL))::BIGINT AS null_key_rows
FROM conformed c GROUP BY c.file_name
