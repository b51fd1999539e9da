SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id, distance,
    distance_group AS reported_group,
    CASE WHEN distance IS NOT NULL THEN least(11, floor(distance / 250) + 1) END::INTEGER AS computed_group,
    CASE WHEN distance IS NULL AND distance_group IS NULL THEN NULL
         ELSE (CASE WHEN distance IS NOT NULL THEN least(11, floor(distance / 250) + 1) END) IS NOT DISTINCT FROM distance_group END AS matches
FROM normalized
