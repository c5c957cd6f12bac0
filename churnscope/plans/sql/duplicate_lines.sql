-- duplicate_lines, over the views of common/events.sql
SELECT raw, count(*) AS copies, count(DISTINCT source_file) AS files FROM lines
WHERE NOT regexp_matches(raw, '^\s*$') GROUP BY 1 HAVING count(*) > 1
