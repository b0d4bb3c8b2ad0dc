-- user_level_history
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
, k AS (SELECT DISTINCT user_id, event_time, level FROM r WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL),
l AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY event_time, level) AS prev FROM k),
s AS (SELECT * FROM l WHERE prev IS NULL OR prev <> level)
SELECT user_id, level, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY user_id ORDER BY event_time, level) AS valid_to
FROM s
