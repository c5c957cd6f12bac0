-- account_lifecycle, over the views of common/events.sql
, a AS (SELECT account FROM signup UNION SELECT account FROM login UNION SELECT account FROM plan_change)
SELECT a.account,
  (SELECT count(*) FROM signup s WHERE s.account = a.account) AS signups,
  (SELECT count(*) FROM login l WHERE l.account = a.account) AS logins,
  (SELECT count(*) FROM plan_change p WHERE p.account = a.account) AS plan_changes,
  (SELECT min(date) FROM signup s WHERE s.account = a.account) AS first_signup,
  (SELECT min(date) FROM login l WHERE l.account = a.account) AS first_login,
  (SELECT max(date) FROM login l WHERE l.account = a.account) AS last_login,
  (SELECT count(*) FROM churn_event c WHERE c.account = a.account) AS churns,
  (SELECT count(*) FROM churn_event c WHERE c.account = a.account) = 0 AS retained
FROM a
