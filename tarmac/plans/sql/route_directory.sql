WITH r AS (SELECT origin_airport_id, dest_airport_id, count(DISTINCT op_unique_carrier)::BIGINT AS carriers, count(*)::BIGINT AS flights
           FROM normalized GROUP BY ALL),
dc AS (SELECT origin_airport_id, dest_airport_id, distance, count(*) AS k FROM normalized WHERE distance IS NOT NULL
      GROUP BY origin_airport_id, dest_airport_id, distance),
d AS (SELECT origin_airport_id, dest_airport_id, distance FROM dc
      QUALIFY row_number() OVER (PARTITION BY origin_airport_id, dest_airport_id ORDER BY k DESC, distance) = 1)
SELECT r.origin_airport_id, r.dest_airport_id, o.airport_code AS origin_code, o.city_name AS origin_city,
    t.airport_code AS dest_code, t.city_name AS dest_city, d.distance, r.carriers, r.flights
FROM r LEFT JOIN d USING (origin_airport_id, dest_airport_id)
LEFT JOIN airports o ON o.airport_id = r.origin_airport_id
LEFT JOIN airports t ON t.airport_id = r.dest_airport_id
