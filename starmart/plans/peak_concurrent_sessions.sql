-- Every start of a play and every midnight is tried, with all plays that run at that moment.
WITH plays AS (
  SELECT DISTINCT sessionId, ts AS start, ts + 1000 * CAST(floor(least(length, 1e12)) AS BIGINT) AS stop
  FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL AND length >= 1 AND isfinite(length)
),
moments AS (
  SELECT start AS moment FROM plays
  UNION
  SELECT CAST(floor(start / 86400000) AS BIGINT) * 86400000 FROM plays
),
counted AS (
  SELECT moment, count(DISTINCT sessionId) AS n
  FROM moments LEFT JOIN plays ON start <= moment AND moment < stop GROUP BY moment
)
SELECT CAST(make_timestamp(moment * 1000) AS DATE) AS date, max(n) AS peak, make_timestamp(arg_min(moment, (-n, moment)) * 1000) AS peak_at
FROM counted GROUP BY 1
