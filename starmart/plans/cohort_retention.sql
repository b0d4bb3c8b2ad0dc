-- cohort_retention
WITH records AS (
  SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId FROM listen_log
),
r AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(userId, ' 	
'), '^[0-9]+$') THEN TRY_CAST(trim(userId, ' 	
') AS BIGINT) END AS user_id,
    make_timestamp(ts * 1000) AS event_time,
    CAST(make_timestamp(ts * 1000) AS DATE) AS date
  FROM records
),
plays AS (
  SELECT * FROM r WHERE page = 'NextSong' AND ts IS NOT NULL
)
, c AS (SELECT user_id, CAST(date_trunc('week', CAST(make_timestamp(CAST(min(registration) AS BIGINT) * 1000) AS DATE)) AS DATE) AS cohort_week
        FROM r WHERE user_id IS NOT NULL AND registration IS NOT NULL GROUP BY user_id),
a AS (SELECT DISTINCT p.user_id, c.cohort_week, CAST(date_trunc('week', p.date) AS DATE) AS pw
      FROM plays p JOIN c ON p.user_id = c.user_id),
s AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM a GROUP BY cohort_week)
SELECT a.cohort_week, CAST((a.pw - a.cohort_week) / 7 AS INTEGER) AS week_offset, count(DISTINCT a.user_id) AS users, s.cohort_size
FROM a JOIN s ON a.cohort_week = s.cohort_week GROUP BY 1, 2, s.cohort_size
