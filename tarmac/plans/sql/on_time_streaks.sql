WITH legs AS (SELECT DISTINCT op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id FROM normalized),
good AS (SELECT DISTINCT op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id, fl_date::DATE AS d
         FROM normalized WHERE arr_del15 = 0),
isl AS (SELECT *, d - (row_number() OVER (PARTITION BY op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id ORDER BY d))::INTEGER AS island FROM good),
runs AS (SELECT op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id, count(*) AS len, min(d) AS start FROM isl GROUP BY op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id, island),
best AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id ORDER BY len DESC, start) = 1)
SELECT l.*, coalesce(b.len, 0)::INTEGER AS longest_streak, b.start AS streak_start
FROM legs l LEFT JOIN best b USING (op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id)
