-- The views that every report statement begins with: events, their times and the tables made of them.
WITH lines AS (
    SELECT source_file, line_no, raw FROM activity_lines
    UNION ALL
    SELECT source_file, line_no, raw FROM account_lines
), events AS (
    SELECT source_file, line_no, raw FROM lines
    WHERE NOT regexp_matches(raw, '^\s*$') AND json_valid(raw) AND json_type(raw) = 'OBJECT'
), parsed AS (
    SELECT source_file, line_no, raw,
           json_extract_string(raw, '$.log_type') AS log_type,
           json_extract_string(raw, '$.date') AS date_text,
           json_extract_string(raw, '$.account') AS account,
           json_extract_string(raw, '$.level') AS level,
           json_extract_string(raw, '$.plan') AS plan,
           json_extract_string(raw, '$.firstname') AS firstname,
           json_extract_string(raw, '$.lastname') AS lastname,
           json_extract_string(raw, '$.address') AS address,
           json_extract_string(raw, '$.details') AS details
    FROM events
), timed AS (
    SELECT *,
           TRY_CAST(replace(regexp_extract(date_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?'), 'T', ' ') AS TIMESTAMP) AS wall,
           CASE WHEN regexp_matches(date_text, '[+-]\d{2}:?\d{2}$')
                THEN (CASE WHEN regexp_extract(date_text, '([+-])(\d{2}):?(\d{2})$', 1) = '-' THEN -1 ELSE 1 END)
                     * (CAST(regexp_extract(date_text, '([+-])(\d{2}):?(\d{2})$', 2) AS INTEGER) * 3600
                        + CAST(regexp_extract(date_text, '([+-])(\d{2}):?(\d{2})$', 3) AS INTEGER) * 60)
                ELSE 0 END AS off_s
    FROM parsed
), ev AS (
    SELECT *, wall - to_seconds(off_s) AS utc FROM timed
), signup AS (
    SELECT wall AS date, account, level, plan, firstname, lastname, address FROM ev WHERE log_type = 'SIGN_UP'
), login AS (
    SELECT wall AS date, account, level, details FROM ev WHERE log_type = 'LOGIN'
), plan_change AS (
    SELECT wall AS date, account, level,
           CASE WHEN json_type(raw, '$.details') = 'OBJECT' THEN TRY_CAST(replace(regexp_extract(json_extract_string(raw, '$.details.change_date'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?'), 'T', ' ') AS TIMESTAMP) END AS details_change_date,
           CASE WHEN json_type(raw, '$.details') = 'OBJECT' THEN json_extract_string(raw, '$.details.from') END AS details_from,
           CASE WHEN json_type(raw, '$.details') = 'OBJECT' THEN json_extract_string(raw, '$.details.to') END AS details_to
    FROM ev WHERE log_type = 'PLAN_CHANGE'
), dl AS (
    SELECT account, date FROM login WHERE date IS NOT NULL
), churn_event AS (
    SELECT DISTINCT l.account, l.date AS churn_date FROM dl l
    WHERE NOT EXISTS (SELECT 1 FROM dl m WHERE m.account IS NOT DISTINCT FROM l.account AND m.date > l.date
                      AND m.date <= l.date + INTERVAL 30 DAY)
      AND (SELECT max(date) FROM dl) > l.date + INTERVAL 30 DAY
), user_location AS (
    SELECT account, date, address,
           CASE WHEN address IS NULL OR length(address) - length(replace(address, ' ', '')) < 2 THEN NULL
                WHEN length(split_part(address, ' ', length(address) - length(replace(address, ' ', '')) - 1)) > 2
                THEN split_part(split_part(address, ' ', length(address) - length(replace(address, ' ', '')) - 1), ',', 2)
                ELSE split_part(address, ' ', length(address) - length(replace(address, ' ', '')) - 1) END AS province
    FROM signup
), flag_logins AS (
    SELECT account, utc AS date, row_number() OVER () AS rid FROM ev WHERE log_type = 'LOGIN' AND utc IS NOT NULL
), flag_next AS (
    SELECT account, date, lead(date) OVER (PARTITION BY account ORDER BY date, rid) AS nxt FROM flag_logins
), login_churn_flags AS (
    SELECT account, date, (nxt IS NULL OR nxt >= date + INTERVAL 30 DAY) AS is_churn FROM flag_next
    WHERE date <= (SELECT max(date) FROM flag_logins) - INTERVAL 30 DAY
), retained_logins AS (
    SELECT * FROM login_churn_flags f
    WHERE NOT EXISTS (SELECT 1 FROM login_churn_flags g WHERE g.account = f.account AND g.is_churn)
), expl_signup AS (
    SELECT account, utc AS date, address,
           CASE WHEN address IS NULL OR len(string_split(address, ' ')) < 3 THEN NULL
                WHEN length(string_split(address, ' ')[-3]) > 2 THEN right(string_split(address, ' ')[-3], 2)
                ELSE string_split(address, ' ')[-3] END AS province
    FROM ev WHERE log_type = 'SIGN_UP'
), plan_ev AS (
    SELECT account, date AS at_time, 0 AS rnk, plan FROM signup
    UNION ALL
    SELECT account, coalesce(details_change_date, date), 1, details_to FROM plan_change
), plan_ok AS (
    SELECT * FROM plan_ev WHERE account IS NOT NULL AND at_time IS NOT NULL AND plan IS NOT NULL
)
