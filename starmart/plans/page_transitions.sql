-- page_transitions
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
, t AS (SELECT lag(page) OVER (PARTITION BY userId, sessionId ORDER BY itemInSession, ts NULLS LAST, page) AS from_page,
               page AS to_page,
               row_number() OVER (PARTITION BY userId, sessionId ORDER BY itemInSession, ts NULLS LAST, page) AS rn
        FROM r)
SELECT from_page, to_page, count(*) AS transitions FROM t WHERE rn > 1 GROUP BY from_page, to_page
