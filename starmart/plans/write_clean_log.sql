-- write_clean_log
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId, min(log_file) AS log_file FROM listen_log GROUP BY ALL
