-- plays_by_hour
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
SELECT h.hour, count(p.hour) AS plays, count(DISTINCT p.user_id) AS listeners
FROM (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h
LEFT JOIN (SELECT CAST(hour(event_time) AS INTEGER) AS hour, user_id FROM plays) p ON p.hour = h.hour
GROUP BY h.hour
