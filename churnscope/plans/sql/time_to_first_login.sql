-- time_to_first_login, over the views of common/events.sql
, f AS (SELECT account, min(date) AS first_signup FROM signup WHERE date IS NOT NULL GROUP BY 1)
SELECT f.account, f.first_signup, min(dl.date) AS first_login, CAST(floor(epoch(min(dl.date) - f.first_signup) / 86400) AS BIGINT) AS days_to_first_login
FROM f LEFT JOIN dl ON dl.account = f.account AND dl.date >= f.first_signup GROUP BY 1, 2
