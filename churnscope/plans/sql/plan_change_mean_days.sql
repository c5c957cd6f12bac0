-- plan_change_mean_days, over the views of common/events.sql
, ch AS (
  SELECT account,
         'from-' || json_extract_string(raw, '$.details.from') || '-to-' || json_extract_string(raw, '$.details.to') AS change_type,
         (TRY_CAST(replace(regexp_extract(json_extract_string(raw, '$.details.change_date'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?'), 'T', ' ') AS TIMESTAMP)
          - to_seconds(CASE WHEN regexp_matches(json_extract_string(raw, '$.details.change_date'), '[+-]\d{2}:?\d{2}$')
                THEN (CASE WHEN regexp_extract(json_extract_string(raw, '$.details.change_date'), '([+-])(\d{2}):?(\d{2})$', 1) = '-' THEN -1 ELSE 1 END)
                     * (CAST(regexp_extract(json_extract_string(raw, '$.details.change_date'), '([+-])(\d{2}):?(\d{2})$', 2) AS INTEGER) * 3600
                        + CAST(regexp_extract(json_extract_string(raw, '$.details.change_date'), '([+-])(\d{2}):?(\d{2})$', 3) AS INTEGER) * 60)
                ELSE 0 END)) AS change_date
  FROM ev WHERE log_type = 'PLAN_CHANGE' AND json_type(raw, '$.details') = 'OBJECT'
)
SELECT change_type, avg(floor(epoch(ch.change_date - s.utc) / 86400)) AS time_to_change
FROM ch JOIN ev s ON s.log_type = 'SIGN_UP' AND s.account = ch.account
WHERE change_type IS NOT NULL GROUP BY 1
