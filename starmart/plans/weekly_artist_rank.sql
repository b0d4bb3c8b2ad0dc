-- weekly_artist_rank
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
, c AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, artist, count(*) AS plays
        FROM plays WHERE artist IS NOT NULL GROUP BY 1, 2),
t AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist) AS INTEGER) AS rank FROM c)
      WHERE rank <= 10)
SELECT t.week_start, t.rank, t.artist, t.plays, p.rank AS prev_rank
FROM t LEFT JOIN t p ON p.artist = t.artist AND p.week_start = t.week_start - INTERVAL 7 DAY
