WITH v AS (
    SELECT origin_airport_id, dest_airport_id, arr_delay_new,
        row_number() OVER (PARTITION BY origin_airport_id, dest_airport_id ORDER BY arr_delay_new) AS pos,
        count(*) OVER (PARTITION BY origin_airport_id, dest_airport_id) AS n
    FROM normalized WHERE arr_delay_new IS NOT NULL)
SELECT origin_airport_id, dest_airport_id, max(n)::BIGINT AS arrived,
    max(arr_delay_new) FILTER (WHERE pos = (50 * n + 99) // 100) AS p50,
    max(arr_delay_new) FILTER (WHERE pos = (90 * n + 99) // 100) AS p90,
    max(arr_delay_new) FILTER (WHERE pos = (99 * n + 99) // 100) AS p99
FROM v GROUP BY origin_airport_id, dest_airport_id
