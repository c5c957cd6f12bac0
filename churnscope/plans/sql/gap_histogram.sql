-- gap_histogram, over the views of common/events.sql
SELECT CAST(floor(epoch(nxt - date) / 86400) AS BIGINT) AS days, count(*) AS gaps
FROM (SELECT account, date, lead(date) OVER (PARTITION BY account ORDER BY date) AS nxt FROM dl) WHERE nxt IS NOT NULL GROUP BY 1
