SELECT o.fl_date AS fl_date_text, count(*)::BIGINT AS rows
FROM ontime_rows o
WHERE o.fl_date IS NOT NULL AND (NOT regexp_full_match(o.fl_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} (AM|PM)')
      OR try_strptime(o.fl_date, '%m/%d/%Y %I:%M:%S %p') IS NULL)
GROUP BY o.fl_date
