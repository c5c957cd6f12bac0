-- plan_transition_matrix, over the views of common/events.sql
SELECT details_from AS from_plan, details_to AS to_plan, count(*) AS changes, count(DISTINCT account) AS accounts
FROM plan_change GROUP BY 1, 2
