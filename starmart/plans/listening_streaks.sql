-- listening_streaks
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
, d AS (SELECT DISTINCT user_id, date FROM plays WHERE user_id IS NOT NULL),
g AS (SELECT user_id, date, date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY date) AS INTEGER) AS grp FROM d),
runs AS (SELECT user_id, grp, count(*) AS len, min(date) AS start FROM g GROUP BY user_id, grp)
SELECT user_id, CAST(sum(len) AS INTEGER) AS active_days, CAST(max(len) AS INTEGER) AS longest_streak,
       arg_min(start, (-len, start)) AS streak_start
FROM runs GROUP BY user_id
