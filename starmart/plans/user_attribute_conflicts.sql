-- user_attribute_conflicts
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
SELECT user_id, count(DISTINCT firstName) AS first_names, count(DISTINCT lastName) AS last_names,
       count(DISTINCT gender) AS genders, count(DISTINCT registration) AS registrations
FROM r WHERE user_id IS NOT NULL GROUP BY user_id
HAVING count(DISTINCT firstName) > 1 OR count(DISTINCT lastName) > 1 OR count(DISTINCT gender) > 1 OR count(DISTINCT registration) > 1
