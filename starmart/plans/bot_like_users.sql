-- bot_like_users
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
, h AS (SELECT user_id, date_trunc('hour', event_time) AS hour, count(*) AS n FROM plays WHERE user_id IS NOT NULL GROUP BY 1, 2),
u AS (SELECT user_id, max(n) AS peak_plays, sum(n) AS total_plays FROM h GROUP BY user_id)
SELECT u.user_id, (SELECT min(hour) FROM h WHERE h.user_id = u.user_id AND h.n = u.peak_plays) AS peak_hour,
       u.peak_plays, CAST(u.total_plays AS BIGINT) AS total_plays
FROM u WHERE u.peak_plays > 20
