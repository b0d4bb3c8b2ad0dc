-- users_latest_by_day
WITH records AS (
  SELECT
    TRY_CAST(regexp_extract(regexp_extract(log_file, '([^/]*)$', 1), '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date,
    CASE WHEN strlen(level) <= 256 THEN level ELSE left(level, list_max(list_filter(range(0, length(level) + 1), lambda i: strlen(left(level, i)) <= 256))) END AS level,
    CASE WHEN strlen(firstName) <= 256 THEN firstName ELSE left(firstName, list_max(list_filter(range(0, length(firstName) + 1), lambda i: strlen(left(firstName, i)) <= 256))) END AS firstName,
    CASE WHEN strlen(lastName) <= 256 THEN lastName ELSE left(lastName, list_max(list_filter(range(0, length(lastName) + 1), lambda i: strlen(left(lastName, i)) <= 256))) END AS lastName,
    CASE WHEN strlen(gender) <= 256 THEN gender ELSE left(gender, list_max(list_filter(range(0, length(gender) + 1), lambda i: strlen(left(gender, i)) <= 256))) END AS gender,
    ts,
    CASE WHEN TRY_CAST(trim(userId, ' \t\n\r') AS DECIMAL(38,6)) = floor(TRY_CAST(trim(userId, ' \t\n\r') AS DECIMAL(38,6))) THEN TRY_CAST(TRY_CAST(trim(userId, ' \t\n\r') AS DECIMAL(38,6)) AS INTEGER) END AS user_id
  FROM listen_log
),
-- Each user's latest row of a file date, as a value that compares like the merge does: null lowest.
latest AS (
  SELECT file_date, user_id,
         max(struct_pack(ts := ts,
           level := CASE WHEN regexp_matches(level, '^\s*$') OR level IS NULL THEN '' ELSE '+' || level END,
           first_name := CASE WHEN regexp_matches(firstName, '^\s*$') OR firstName IS NULL THEN '' ELSE '+' || firstName END,
           last_name := CASE WHEN regexp_matches(lastName, '^\s*$') OR lastName IS NULL THEN '' ELSE '+' || lastName END,
           gender := CASE WHEN regexp_matches(gender, '^\s*$') OR gender IS NULL THEN '' ELSE '+' || gender END)) AS latest_row
  FROM records WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
),
merged AS (
  SELECT file_date, latest_row,
         max(latest_row) OVER (PARTITION BY user_id ORDER BY file_date NULLS LAST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
  FROM latest
),
changes AS (
  SELECT file_date, count(*) FILTER (held IS NULL) AS inserted, count(*) FILTER (latest_row > held) AS updated
  FROM merged GROUP BY file_date
)
SELECT d.file_date, coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated,
       CAST(sum(coalesce(inserted, 0)) OVER (ORDER BY d.file_date NULLS LAST) AS BIGINT) AS users
FROM (SELECT DISTINCT file_date FROM records) d LEFT JOIN changes c ON d.file_date IS NOT DISTINCT FROM c.file_date
