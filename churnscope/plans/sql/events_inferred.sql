-- events_inferred, over the views of common/events.sql
SELECT source_file, line_no, log_type, utc AS date, account, level, plan, firstname, lastname, address, details FROM ev
