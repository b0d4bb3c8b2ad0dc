-- build_dim_artists
WITH staging_events AS (
  SELECT
    CASE WHEN regexp_matches(CASE WHEN strlen(artist) <= 256 THEN artist ELSE left(artist, list_max(list_filter(range(0, length(artist) + 1), lambda i: strlen(left(artist, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(artist) <= 256 THEN artist ELSE left(artist, list_max(list_filter(range(0, length(artist) + 1), lambda i: strlen(left(artist, i)) <= 256))) END END AS artist,
    CASE WHEN regexp_matches(CASE WHEN strlen(auth) <= 256 THEN auth ELSE left(auth, list_max(list_filter(range(0, length(auth) + 1), lambda i: strlen(left(auth, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(auth) <= 256 THEN auth ELSE left(auth, list_max(list_filter(range(0, length(auth) + 1), lambda i: strlen(left(auth, i)) <= 256))) END END AS auth,
    CASE WHEN regexp_matches(CASE WHEN strlen(firstName) <= 256 THEN firstName ELSE left(firstName, list_max(list_filter(range(0, length(firstName) + 1), lambda i: strlen(left(firstName, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(firstName) <= 256 THEN firstName ELSE left(firstName, list_max(list_filter(range(0, length(firstName) + 1), lambda i: strlen(left(firstName, i)) <= 256))) END END AS firstName,
    CASE WHEN regexp_matches(CASE WHEN strlen(gender) <= 256 THEN gender ELSE left(gender, list_max(list_filter(range(0, length(gender) + 1), lambda i: strlen(left(gender, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(gender) <= 256 THEN gender ELSE left(gender, list_max(list_filter(range(0, length(gender) + 1), lambda i: strlen(left(gender, i)) <= 256))) END END AS gender,
    CAST(itemInSession AS INTEGER) AS itemInSession,
    CASE WHEN regexp_matches(CASE WHEN strlen(lastName) <= 256 THEN lastName ELSE left(lastName, list_max(list_filter(range(0, length(lastName) + 1), lambda i: strlen(left(lastName, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(lastName) <= 256 THEN lastName ELSE left(lastName, list_max(list_filter(range(0, length(lastName) + 1), lambda i: strlen(left(lastName, i)) <= 256))) END END AS lastName,
    length,
    CASE WHEN regexp_matches(CASE WHEN strlen(level) <= 256 THEN level ELSE left(level, list_max(list_filter(range(0, length(level) + 1), lambda i: strlen(left(level, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(level) <= 256 THEN level ELSE left(level, list_max(list_filter(range(0, length(level) + 1), lambda i: strlen(left(level, i)) <= 256))) END END AS level,
    CASE WHEN regexp_matches(CASE WHEN strlen(location) <= 256 THEN location ELSE left(location, list_max(list_filter(range(0, length(location) + 1), lambda i: strlen(left(location, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(location) <= 256 THEN location ELSE left(location, list_max(list_filter(range(0, length(location) + 1), lambda i: strlen(left(location, i)) <= 256))) END END AS location,
    CASE WHEN regexp_matches(CASE WHEN strlen(method) <= 256 THEN method ELSE left(method, list_max(list_filter(range(0, length(method) + 1), lambda i: strlen(left(method, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(method) <= 256 THEN method ELSE left(method, list_max(list_filter(range(0, length(method) + 1), lambda i: strlen(left(method, i)) <= 256))) END END AS method,
    CASE WHEN regexp_matches(CASE WHEN strlen(page) <= 256 THEN page ELSE left(page, list_max(list_filter(range(0, length(page) + 1), lambda i: strlen(left(page, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(page) <= 256 THEN page ELSE left(page, list_max(list_filter(range(0, length(page) + 1), lambda i: strlen(left(page, i)) <= 256))) END END AS page,
    CAST(registration AS BIGINT) AS registration,
    CAST(sessionId AS INTEGER) AS sessionId,
    CASE WHEN regexp_matches(CASE WHEN strlen(song) <= 256 THEN song ELSE left(song, list_max(list_filter(range(0, length(song) + 1), lambda i: strlen(left(song, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(song) <= 256 THEN song ELSE left(song, list_max(list_filter(range(0, length(song) + 1), lambda i: strlen(left(song, i)) <= 256))) END END AS song,
    CAST(status AS INTEGER) AS status,
    make_timestamp(ts * 1000) AS ts,
    CASE WHEN regexp_matches(CASE WHEN strlen(userAgent) <= 256 THEN userAgent ELSE left(userAgent, list_max(list_filter(range(0, length(userAgent) + 1), lambda i: strlen(left(userAgent, i)) <= 256))) END, '^\s*$') THEN NULL ELSE CASE WHEN strlen(userAgent) <= 256 THEN userAgent ELSE left(userAgent, list_max(list_filter(range(0, length(userAgent) + 1), lambda i: strlen(left(userAgent, i)) <= 256))) END END AS userAgent,
    CASE WHEN TRY_CAST(trim(userId, ' \t\n\r') AS DECIMAL(38,6)) = floor(TRY_CAST(trim(userId, ' \t\n\r') AS DECIMAL(38,6))) THEN TRY_CAST(TRY_CAST(trim(userId, ' \t\n\r') AS DECIMAL(38,6)) AS INTEGER) END AS userId
  FROM listen_log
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
),
dim_artists AS (
  SELECT DISTINCT s.artist_id, s.artist_name AS name, s.artist_location AS location,
         s.artist_latitude AS lattitude, s.artist_longitude AS longitude
  FROM staging_songs s JOIN staging_events e ON e.artist = s.artist_name
  WHERE e.artist IS NOT NULL
)
SELECT * FROM dim_artists
