-- churned_users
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
, k AS (SELECT * FROM r WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, min(ts) AS ct FROM k WHERE page = 'Cancellation Confirmation' GROUP BY user_id)
SELECT c.user_id, make_timestamp(c.ct * 1000) AS churned_at,
       (SELECT max(level) FROM k WHERE k.user_id = c.user_id AND k.page = 'Cancellation Confirmation' AND k.ts = c.ct) AS level_at_churn,
       (SELECT count(*) FROM k WHERE k.user_id = c.user_id AND k.ts < c.ct AND k.page = 'NextSong') AS plays_before,
       (SELECT count(DISTINCT date) FROM k WHERE k.user_id = c.user_id AND k.ts < c.ct) AS active_days
FROM c
