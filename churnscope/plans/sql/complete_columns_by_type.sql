-- complete_columns_by_type, over the views of common/events.sql
, kv AS (SELECT log_type, raw, unnest(json_keys(raw)) AS k FROM parsed),
tot AS (SELECT log_type, count(*) AS n FROM parsed GROUP BY 1)
SELECT kv.log_type, k AS field FROM kv JOIN tot ON tot.log_type IS NOT DISTINCT FROM kv.log_type
GROUP BY kv.log_type, k, tot.n HAVING count(*) FILTER (WHERE json_type(raw, '$."' || k || '"') <> 'NULL') = tot.n
