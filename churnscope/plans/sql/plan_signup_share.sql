-- plan_signup_share, over the views of common/events.sql
SELECT plan, signups, 100.0 * signups / (SELECT count(*) FROM ev WHERE log_type = 'SIGN_UP') AS percent
FROM (SELECT plan, count(*) AS signups FROM ev WHERE log_type = 'SIGN_UP' AND plan IS NOT NULL GROUP BY 1)
