-- duplicate_log_records
SELECT copies, count(*) AS groups, count(*) FILTER (WHERE files > 1) AS cross_file_groups FROM (
  SELECT count(*) AS copies, count(DISTINCT log_file) AS files FROM listen_log GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId)
WHERE copies >= 2 GROUP BY copies
