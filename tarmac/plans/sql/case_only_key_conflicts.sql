SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id,
    count(DISTINCT (raw_date, raw_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id))::BIGINT AS raw_variants,
    count(*)::BIGINT AS rows
FROM conformed WHERE fl_date IS NOT NULL AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
GROUP BY fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id HAVING count(DISTINCT (raw_date, raw_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id)) >= 2
