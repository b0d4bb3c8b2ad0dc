-- visitor_conversion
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
, s AS (SELECT userId, sessionId, bool_or(auth IN ('Guest', 'Logged Out')) AS visitor,
               bool_or(page = 'Submit Registration') AS reg, min(event_time) AS st
        FROM r GROUP BY userId, sessionId)
SELECT CAST(st AS DATE) AS date, count(*) AS visitor_sessions, count(*) FILTER (WHERE reg) AS registering_sessions
FROM s WHERE visitor AND st IS NOT NULL GROUP BY 1
