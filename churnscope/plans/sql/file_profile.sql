-- file_profile, over the views of common/events.sql
SELECT source_file, k AS field, count(*) FILTER (WHERE json_type(raw, '$."' || k || '"') <> 'NULL') AS non_null
FROM (SELECT source_file, raw, unnest(json_keys(raw)) AS k FROM events) GROUP BY 1, 2
