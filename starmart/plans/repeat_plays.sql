-- repeat_plays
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
, p AS (SELECT user_id, song, artist,
          lag(song) OVER (PARTITION BY user_id, sessionId ORDER BY event_time, itemInSession, song NULLS FIRST, artist NULLS FIRST) AS ps,
          lag(artist) OVER (PARTITION BY user_id, sessionId ORDER BY event_time, itemInSession, song NULLS FIRST, artist NULLS FIRST) AS pa
        FROM plays WHERE user_id IS NOT NULL)
SELECT user_id, count(*) FILTER (WHERE song = ps AND artist = pa) AS repeats, count(*) AS plays
FROM p GROUP BY user_id HAVING count(*) FILTER (WHERE song = ps AND artist = pa) > 0
