-- login_client_mix, over the views of common/events.sql
SELECT date_trunc('month', wall + INTERVAL 5 HOUR) AS month,
  CASE WHEN json_type(raw, '$.details') = 'OBJECT' THEN json_extract_string(raw, '$.details.client')
       ELSE nullif(regexp_extract(details, '^[A-Za-z0-9_-]+', 0), '') END AS client,
  count(*) AS logins, count(DISTINCT account) AS accounts
FROM ev WHERE log_type = 'LOGIN' GROUP BY 1, 2
