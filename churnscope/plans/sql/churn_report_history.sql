-- churn_report_history, over the views of common/events.sql: churn worked out anew for each report
, landed AS (
    SELECT e.account, e.wall AS date, date_trunc('month', f.landed_at) AS since
    FROM ev e JOIN log_files f ON f.file_name = e.source_file WHERE e.log_type = 'LOGIN' AND e.wall IS NOT NULL
), reports AS (
    SELECT report_month, row_number() OVER (ORDER BY report_month) AS n
    FROM (SELECT DISTINCT date_trunc('month', landed_at) AS report_month FROM log_files)
), known AS (
    SELECT DISTINCT r.n, r.report_month, l.account, l.date FROM reports r JOIN landed l ON l.since <= r.report_month
), counts AS (
    SELECT k.n, k.report_month, date_trunc('month', k.date + INTERVAL 5 HOUR) AS month, count(DISTINCT k.account) AS churned_accounts
    FROM (SELECT *, lead(date) OVER (PARTITION BY n, account ORDER BY date) AS nxt, max(date) OVER (PARTITION BY n) AS horizon FROM known) k
    WHERE (nxt IS NULL OR nxt > date + INTERVAL 30 DAY) AND horizon > date + INTERVAL 30 DAY
    GROUP BY ALL
)
SELECT c.report_month, c.month, c.churned_accounts, c.churned_accounts - coalesce(p.churned_accounts, 0) AS change
FROM counts c LEFT JOIN counts p ON p.n = c.n - 1 AND p.month = c.month
