-- log_types, over the views of common/events.sql
SELECT DISTINCT log_type FROM parsed
