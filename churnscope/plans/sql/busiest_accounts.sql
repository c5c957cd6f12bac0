-- busiest_accounts, over the views of common/events.sql
SELECT CAST(row_number() OVER (ORDER BY logins DESC, account) AS INTEGER) AS rank, account, logins,
       CAST(logins AS DOUBLE) / (SELECT count(*) FROM login) AS share
FROM (SELECT account, count(*) AS logins FROM login GROUP BY 1) ORDER BY logins DESC, account LIMIT 20
