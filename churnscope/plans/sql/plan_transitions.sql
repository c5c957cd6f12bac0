-- plan_transitions, over the views of common/events.sql
SELECT p.details_from || ' to ' || p.details_to AS plan_change, count(DISTINCT p.account) AS customers,
       avg(trunc(epoch(p.details_change_date - s.date) / 86400)) AS avg_days_to_change
FROM plan_change p JOIN signup s ON s.account = p.account GROUP BY 1 ORDER BY 1 NULLS LAST
