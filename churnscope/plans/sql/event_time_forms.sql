-- event_time_forms, over the views of common/events.sql
SELECT source_file, line_no, wall AS wall_time, utc AS utc_time,
       date_trunc('month', wall + INTERVAL 5 HOUR) AS warehouse_month,
       last_day(CAST(utc - INTERVAL 5 HOUR AS DATE)) AS exploration_month
FROM ev WHERE date_text IS NOT NULL
