-- next_login, over the views of common/events.sql
SELECT account, date, nxt AS next_login, CAST(floor(epoch(nxt - date)) AS BIGINT) AS gap_seconds
FROM (SELECT account, date, lead(date) OVER (PARTITION BY account ORDER BY date) AS nxt FROM dl)
