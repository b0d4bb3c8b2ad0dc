-- top_songs_per_location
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
SELECT location, rank, song, artist, plays FROM (
  SELECT location, song, artist, count(*) AS plays,
         CAST(row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, song, artist) AS INTEGER) AS rank
  FROM plays
  WHERE location IS NOT NULL AND NOT regexp_matches(location, '^\s*$') AND song IS NOT NULL AND artist IS NOT NULL
  GROUP BY location, song, artist)
WHERE rank <= 3
