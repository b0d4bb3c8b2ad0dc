-- ambiguous_song_matches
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
),
splays AS (
  SELECT user_id, event_time, date, length, CASE WHEN regexp_matches(CASE WHEN strlen(song) <= 256 THEN song ELSE left(song, list_max(list_filter(range(0, length(song) + 1), lambda i: strlen(left(song, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(song) <= 256 THEN song ELSE left(song, list_max(list_filter(range(0, length(song) + 1), lambda i: strlen(left(song, i)) <= 256))) END END AS song, CASE WHEN regexp_matches(CASE WHEN strlen(artist) <= 256 THEN artist ELSE left(artist, list_max(list_filter(range(0, length(artist) + 1), lambda i: strlen(left(artist, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(artist) <= 256 THEN artist ELSE left(artist, list_max(list_filter(range(0, length(artist) + 1), lambda i: strlen(left(artist, i)) <= 256))) END END AS artist FROM plays
),
staging_songs AS (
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
, i AS (SELECT title, artist_name, count(DISTINCT song_id) AS song_ids FROM staging_songs WHERE song_id IS NOT NULL GROUP BY 1, 2),
g AS (SELECT song, artist, count(*) AS plays FROM splays GROUP BY song, artist)
SELECT g.song, g.artist, i.song_ids, g.plays FROM g JOIN i ON g.song = i.title AND g.artist = i.artist_name WHERE i.song_ids >= 2
