-- churn_threshold_returns, over the views of common/events.sql: each threshold by itself
, pairs AS (
    SELECT account, date, lead(date) OVER (PARTITION BY account ORDER BY date) AS nxt, max(date) OVER () AS horizon
    FROM (SELECT DISTINCT account, date FROM dl WHERE account IS NOT NULL)
)
SELECT CAST(d AS INTEGER) AS days, count(date) AS silences, count(nxt) AS returned, count(nxt) / nullif(count(date), 0) AS return_share
FROM range(1, 91) r(d) LEFT JOIN pairs ON horizon > date + to_days(CAST(d AS INTEGER)) AND (nxt IS NULL OR nxt > date + to_days(CAST(d AS INTEGER)))
GROUP BY d
