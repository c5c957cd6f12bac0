-- late_lines, over the views of common/events.sql
SELECT e.source_file, e.line_no, e.log_type, e.utc AS event_time, f.landed_at,
       CAST(floor(epoch(f.landed_at - e.utc) / 3600) AS BIGINT) AS lateness_hours
FROM ev e JOIN log_files f ON f.file_name = e.source_file
WHERE e.utc IS NOT NULL AND f.landed_at - e.utc > INTERVAL 7 DAY
