-- daily_plays_and_listeners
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
SELECT date, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT CASE WHEN level = 'paid' THEN user_id END) AS paid_listeners, sum(length) AS seconds
FROM plays GROUP BY date
