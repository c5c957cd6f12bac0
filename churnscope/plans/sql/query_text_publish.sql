-- query_text_publish, over the views of common/events.sql
, by_day AS (SELECT DISTINCT CAST(date AS DATE) AS day, province FROM user_location)
SELECT 1 AS position, 'province_by_day' AS table_name, true AS published, (SELECT count(*) FROM by_day) AS row_count
UNION ALL SELECT 2, 'province_peak', true, (SELECT count(*) FROM (SELECT DISTINCT province FROM by_day))
UNION ALL SELECT 3, 'province_by_day', false, (SELECT count(*) FROM by_day)
UNION ALL SELECT 4, 'province_peak', true, (SELECT count(DISTINCT province) FROM by_day)
