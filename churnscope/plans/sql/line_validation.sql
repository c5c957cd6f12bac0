-- line_validation, over the views of common/events.sql
SELECT source_file, line_no, reason FROM (
SELECT l.source_file, l.line_no,
  CASE WHEN regexp_matches(l.raw, '^\s*$') THEN 'blank'
       WHEN p.raw IS NULL THEN 'not_json'
       WHEN p.log_type IS NULL THEN 'no_log_type'
       WHEN p.log_type NOT IN ('SIGN_UP', 'LOGIN', 'PLAN_CHANGE') THEN 'unknown_log_type'
       WHEN p.date_text IS NULL THEN 'no_date'
       WHEN NOT regexp_matches(p.date_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}') THEN 'bad_date'
       WHEN p.account IS NULL THEN 'no_account' END AS reason
FROM lines l LEFT JOIN parsed p ON p.source_file = l.source_file AND p.line_no = l.line_no AND p.raw = l.raw)
WHERE reason IS NOT NULL
