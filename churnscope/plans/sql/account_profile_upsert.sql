-- account_profile_upsert, over the views of common/events.sql
, accts AS (SELECT account FROM signup UNION SELECT account FROM login UNION SELECT account FROM plan_change)
SELECT a.account,
  (SELECT min(date) FROM signup s WHERE s.account = a.account) AS first_signup,
  (SELECT arg_max(plan, (at_time, rnk, plan)) FROM plan_ok p WHERE p.account = a.account) AS plan,
  (SELECT province FROM user_location u WHERE u.account = a.account ORDER BY date DESC NULLS LAST, province DESC NULLS LAST LIMIT 1) AS province,
  (SELECT max(date) FROM login l WHERE l.account = a.account) AS last_login,
  (SELECT count(*) FROM login l WHERE l.account = a.account) AS logins
FROM accts a WHERE a.account IS NOT NULL
