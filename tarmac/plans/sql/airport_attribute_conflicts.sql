WITH sides AS (
    SELECT origin_airport_id AS airport_id, origin_city_name AS city, origin_state_abr AS state FROM cleaned
    UNION ALL SELECT dest_airport_id, dest_city_name, dest_state_abr FROM cleaned)
SELECT s.airport_id, count(*)::BIGINT AS mentions, count(DISTINCT s.city)::BIGINT AS city_variants,
    count(DISTINCT s.state)::BIGINT AS state_variants,
    count(*) FILTER (WHERE s.city IS NOT NULL AND (a.airport_id IS NULL OR lower(s.city) <> lower(a.city_name)))::BIGINT AS city_mismatches,
    bool_or(a.airport_id IS NOT NULL) AS in_dimension
FROM sides s LEFT JOIN airports a ON a.airport_id = s.airport_id
GROUP BY s.airport_id
