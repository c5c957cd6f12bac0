-- events_by_type_write, over the views of common/events.sql
SELECT log_type, count(*) AS events FROM parsed GROUP BY 1
