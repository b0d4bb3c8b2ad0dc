-- session_summary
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
SELECT user_id, sessionId AS session_id, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*) AS records, count(*) FILTER (WHERE page = 'NextSong' AND ts IS NOT NULL) AS plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong' AND ts IS NOT NULL), 0) AS seconds,
       count(DISTINCT page) AS pages
FROM r GROUP BY user_id, sessionId
