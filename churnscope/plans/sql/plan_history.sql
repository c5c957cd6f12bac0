-- plan_history, over the views of common/events.sql: a setting starts a stretch if the latest one before it differs
, settings AS (
    SELECT account, at_time, arg_max(plan, (rnk, plan)) AS plan FROM plan_ok GROUP BY 1, 2
), starts AS (
    SELECT s.*, (SELECT arg_max(b.plan, b.at_time) FROM settings b WHERE b.account = s.account AND b.at_time < s.at_time) AS before FROM settings s
)
SELECT s.account, s.plan, s.at_time AS valid_from,
       (SELECT min(n.at_time) FROM starts n WHERE n.account = s.account AND n.at_time > s.at_time AND n.plan IS DISTINCT FROM n.before) AS valid_to
FROM starts s WHERE s.plan IS DISTINCT FROM s.before
