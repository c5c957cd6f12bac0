-- rolling_active_accounts, over the views of common/events.sql
SELECT d.day, (SELECT count(DISTINCT account) FROM dl WHERE CAST(dl.date AS DATE) BETWEEN d.day - 29 AND d.day) AS active_accounts
FROM (SELECT CAST(unnest(generate_series(min(CAST(date AS DATE)), max(CAST(date AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM dl) d
