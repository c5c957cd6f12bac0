-- orphan_plan_changes, over the views of common/events.sql
SELECT * FROM plan_change p WHERE NOT EXISTS (SELECT 1 FROM signup s WHERE s.account = p.account)
