-- catalog_duplicates
SELECT song_id, sum(n) AS records, count(*) AS versions FROM (
  SELECT song_id, count(*) AS n FROM song_catalog WHERE song_id IS NOT NULL
  GROUP BY num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, song_id, title, duration, year)
GROUP BY song_id HAVING sum(n) >= 2
