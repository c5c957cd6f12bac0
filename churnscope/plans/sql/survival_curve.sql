-- survival_curve, over the views of common/events.sql
, s AS (SELECT account, min(date) AS st FROM signup WHERE date IS NOT NULL GROUP BY 1),
h AS (SELECT max(date) AS hz FROM dl),
t AS (SELECT s.account, (SELECT min(churn_date) FROM churn_event c WHERE c.account = s.account AND c.churn_date >= s.st) AS fc, s.st FROM s),
tt AS (SELECT CAST(floor(epoch(coalesce(fc, (SELECT hz FROM h)) - st) / 86400) AS BIGINT) AS day, fc IS NOT NULL AS ev FROM t),
d AS (SELECT day, (SELECT count(*) FROM tt t2 WHERE t2.day >= t1.day) AS at_risk, count(*) FILTER (WHERE ev) AS churned FROM tt t1 GROUP BY day HAVING count(*) FILTER (WHERE ev) > 0)
SELECT day, at_risk, churned, exp(sum(ln(1 - CAST(churned AS DOUBLE) / at_risk)) OVER (ORDER BY day)) AS survival FROM d
