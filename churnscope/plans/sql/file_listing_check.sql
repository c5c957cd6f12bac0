-- file_listing_check, over the views of common/events.sql
, per AS (
  SELECT l.source_file AS file_name, count(*) AS lines, count(e.line_no) AS events, min(e.utc) AS first_event, max(e.utc) AS last_event
  FROM lines l LEFT JOIN ev e ON e.source_file = l.source_file AND e.line_no = l.line_no AND e.raw = l.raw GROUP BY 1)
SELECT coalesce(f.file_name, per.file_name) AS file_name, f.kind, f.landed_at, coalesce(per.lines, 0) AS lines,
       coalesce(per.events, 0) AS events, per.first_event, per.last_event
FROM log_files f FULL JOIN per ON per.file_name = f.file_name
