SELECT d.div1_airport, d.rows, d.diverted_rows, a.airport_id, a.airport_name
FROM (SELECT div1_airport, count(*)::BIGINT AS rows, count(*) FILTER (WHERE diverted = 1)::BIGINT AS diverted_rows
      FROM normalized WHERE div1_airport IS NOT NULL GROUP BY div1_airport) d
LEFT JOIN airports a ON a.airport_code = d.div1_airport
