-- assumption_checks, over the views of common/events.sql
SELECT 'change_date_differs' AS check_name, (SELECT count(*) FROM plan_change WHERE details_change_date IS NULL OR date IS NULL OR details_change_date <> date) AS violations
UNION ALL SELECT 'several_plan_changes', (SELECT count(*) FROM (SELECT account FROM plan_change GROUP BY 1 HAVING count(*) >= 2))
UNION ALL SELECT 'several_signups', (SELECT count(*) FROM (SELECT account FROM signup GROUP BY 1 HAVING count(*) >= 2))
UNION ALL SELECT 'login_before_signup', (SELECT count(*) FROM (SELECT account, min(date) AS fl FROM login GROUP BY 1) l
                                          JOIN (SELECT account, min(date) AS fs FROM signup GROUP BY 1) s USING (account) WHERE fl < fs)
UNION ALL SELECT 'return_after_churn', (SELECT count(DISTINCT c.account) FROM churn_event c WHERE EXISTS (SELECT 1 FROM login l WHERE l.account = c.account AND l.date > c.churn_date))
UNION ALL SELECT 'address_format', (SELECT count(*) FROM signup WHERE address IS NULL OR NOT regexp_full_match(address, '.+, .+, [A-Z]{2} [A-Za-z][0-9][A-Za-z] [0-9][A-Za-z][0-9]'))
