-- exploration_report, over the views of common/events.sql
SELECT 'log_types' AS result, (SELECT count(*) FROM (SELECT DISTINCT log_type FROM parsed)) AS row_count UNION ALL SELECT 'file_profile' AS result, (SELECT count(*) FROM (SELECT source_file, k AS field, count(*) FILTER (WHERE json_type(raw, '$."' || k || '"') <> 'NULL') AS non_null
FROM (SELECT source_file, raw, unnest(json_keys(raw)) AS k FROM events) GROUP BY 1, 2)) AS row_count UNION ALL SELECT 'complete_columns_by_type' AS result, (SELECT count(*) FROM (SELECT kv.log_type, kv.k FROM (SELECT log_type, raw, unnest(json_keys(raw)) AS k FROM parsed) kv
JOIN (SELECT log_type, count(*) AS n FROM parsed GROUP BY 1) tot ON tot.log_type IS NOT DISTINCT FROM kv.log_type
GROUP BY kv.log_type, kv.k, tot.n HAVING count(*) FILTER (WHERE json_type(kv.raw, '$."' || kv.k || '"') <> 'NULL') = tot.n)) AS row_count UNION ALL SELECT 'monthly_churn_dense' AS result, (SELECT count(*) FROM (SELECT m.month, coalesce(a.ce, 0) AS churn_events, coalesce(a.au, 0) AS active_users,
       CAST(coalesce(a.ce, 0) AS DOUBLE) / nullif(coalesce(a.au, 0), 0) AS churn_rate
FROM (SELECT last_day(CAST(g AS DATE)) AS month FROM (
        SELECT generate_series(min(date_trunc('month', date - INTERVAL 5 HOUR)), max(date_trunc('month', date - INTERVAL 5 HOUR)), INTERVAL 1 MONTH) AS s
        FROM login_churn_flags), unnest(s) AS t(g)) m
LEFT JOIN (SELECT last_day(CAST(date - INTERVAL 5 HOUR AS DATE)) AS month, count(*) FILTER (WHERE is_churn) AS ce, count(DISTINCT account) AS au
           FROM login_churn_flags GROUP BY 1) a ON a.month = m.month ORDER BY 1)) AS row_count UNION ALL SELECT 'plan_signup_share' AS result, (SELECT count(*) FROM (SELECT plan, signups, 100.0 * signups / (SELECT count(*) FROM ev WHERE log_type = 'SIGN_UP') AS percent
FROM (SELECT plan, count(*) AS signups FROM ev WHERE log_type = 'SIGN_UP' AND plan IS NOT NULL GROUP BY 1))) AS row_count UNION ALL SELECT 'plan_change_mean_days' AS result, (SELECT count(*) FROM (SELECT DISTINCT 'from-' || json_extract_string(c.raw, '$.details.from') || '-to-' || json_extract_string(c.raw, '$.details.to') AS t
FROM ev c JOIN ev s ON s.log_type = 'SIGN_UP' AND s.account = c.account
WHERE c.log_type = 'PLAN_CHANGE' AND json_type(c.raw, '$.details') = 'OBJECT'
  AND json_extract_string(c.raw, '$.details.from') IS NOT NULL AND json_extract_string(c.raw, '$.details.to') IS NOT NULL)) AS row_count UNION ALL SELECT 'province_signups' AS result, (SELECT count(*) FROM (SELECT province, count(DISTINCT account) AS accounts FROM expl_signup WHERE province IS NOT NULL GROUP BY 1)) AS row_count UNION ALL SELECT 'province_active_accounts' AS result, (SELECT count(*) FROM (SELECT province, count(DISTINCT account) AS accounts FROM expl_signup
WHERE province IS NOT NULL AND account IN (SELECT account FROM retained_logins) GROUP BY 1)) AS row_count
