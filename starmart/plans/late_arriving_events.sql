-- late_arriving_events
SELECT * FROM (
  SELECT CAST(regexp_extract(regexp_extract(log_file, '([^/]*)$', 1), '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date,
         CAST(CAST(regexp_extract(regexp_extract(log_file, '([^/]*)$', 1), '(\d{4}-\d{2}-\d{2})', 1) AS DATE)
              - CAST(make_timestamp(ts * 1000) AS DATE) AS INTEGER) AS lateness_days,
         count(*) AS rows
  FROM listen_log WHERE ts IS NOT NULL AND regexp_matches(regexp_extract(log_file, '([^/]*)$', 1), '\d{4}-\d{2}-\d{2}')
  GROUP BY 1, 2)
WHERE lateness_days <> 0
