-- artist_name_conflicts
WITH staging_songs AS (
  SELECT
    CAST(num_songs AS VARCHAR) AS num_songs,
    CASE WHEN regexp_matches(CASE WHEN strlen(artist_id) <= 256 THEN artist_id ELSE left(artist_id, list_max(list_filter(range(0, length(artist_id) + 1), lambda i: strlen(left(artist_id, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(artist_id) <= 256 THEN artist_id ELSE left(artist_id, list_max(list_filter(range(0, length(artist_id) + 1), lambda i: strlen(left(artist_id, i)) <= 256))) END END AS artist_id,
    artist_latitude,
    artist_longitude,
    CASE WHEN regexp_matches(CASE WHEN strlen(artist_location) <= 256 THEN artist_location ELSE left(artist_location, list_max(list_filter(range(0, length(artist_location) + 1), lambda i: strlen(left(artist_location, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(artist_location) <= 256 THEN artist_location ELSE left(artist_location, list_max(list_filter(range(0, length(artist_location) + 1), lambda i: strlen(left(artist_location, i)) <= 256))) END END AS artist_location,
    CASE WHEN regexp_matches(CASE WHEN strlen(artist_name) <= 256 THEN artist_name ELSE left(artist_name, list_max(list_filter(range(0, length(artist_name) + 1), lambda i: strlen(left(artist_name, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(artist_name) <= 256 THEN artist_name ELSE left(artist_name, list_max(list_filter(range(0, length(artist_name) + 1), lambda i: strlen(left(artist_name, i)) <= 256))) END END AS artist_name,
    CASE WHEN regexp_matches(CASE WHEN strlen(song_id) <= 256 THEN song_id ELSE left(song_id, list_max(list_filter(range(0, length(song_id) + 1), lambda i: strlen(left(song_id, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(song_id) <= 256 THEN song_id ELSE left(song_id, list_max(list_filter(range(0, length(song_id) + 1), lambda i: strlen(left(song_id, i)) <= 256))) END END AS song_id,
    CASE WHEN regexp_matches(CASE WHEN strlen(title) <= 256 THEN title ELSE left(title, list_max(list_filter(range(0, length(title) + 1), lambda i: strlen(left(title, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(title) <= 256 THEN title ELSE left(title, list_max(list_filter(range(0, length(title) + 1), lambda i: strlen(left(title, i)) <= 256))) END END AS title,
    duration,
    CAST(year AS INTEGER) AS year
  FROM song_catalog
)
, p AS (SELECT DISTINCT artist_id, artist_name FROM staging_songs WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL)
SELECT 'name' AS kind, artist_name AS value, count(*) AS count FROM p GROUP BY artist_name HAVING count(*) >= 2
UNION ALL
SELECT 'id', artist_id, count(*) FROM p GROUP BY artist_id HAVING count(*) >= 2
