WITH plays AS (
  SELECT row_number() OVER () AS play, CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, song, artist
  FROM (SELECT DISTINCT * EXCLUDE (log_file) FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL)
),
owners AS (SELECT DISTINCT title, artist_name, artist_id FROM song_catalog WHERE artist_id IS NOT NULL),
parts AS (
  SELECT month, artist_id, 1.0::DOUBLE / count(*) OVER (PARTITION BY play) AS part
  FROM plays LEFT JOIN owners ON title = song AND artist_name = artist
)
SELECT month, artist_id, sum(part) AS plays, sum(part) / (SELECT count(*) FROM plays p WHERE p.month = parts.month) AS share
FROM parts GROUP BY month, artist_id
