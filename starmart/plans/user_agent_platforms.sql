-- user_agent_platforms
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
SELECT CASE WHEN userAgent IS NULL THEN 'Other' WHEN contains(userAgent, 'iPhone') THEN 'iPhone'
            WHEN contains(userAgent, 'iPad') THEN 'iPad' WHEN contains(userAgent, 'Android') THEN 'Android'
            WHEN contains(userAgent, 'Windows') THEN 'Windows' WHEN contains(userAgent, 'Macintosh') THEN 'Mac'
            WHEN contains(userAgent, 'Linux') THEN 'Linux' ELSE 'Other' END AS platform,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM plays GROUP BY 1
