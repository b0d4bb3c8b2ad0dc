-- upgrade_conversions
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
, k AS (SELECT * FROM r WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT user_id, min(ts) AS ff FROM k WHERE level = 'free' GROUP BY user_id),
p AS (SELECT k.user_id, min(k.ts) AS pt FROM k JOIN f ON k.user_id = f.user_id WHERE k.level = 'paid' AND k.ts >= f.ff GROUP BY k.user_id),
g AS (SELECT user_id, CAST(min(registration) AS BIGINT) AS rm FROM r WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT p.user_id, make_timestamp(p.pt * 1000) AS first_paid_at, make_timestamp(g.rm * 1000) AS registered_at,
       CAST(floor((p.pt - g.rm) / 86400000) AS INTEGER) AS days_to_upgrade
FROM p LEFT JOIN g ON p.user_id = g.user_id
