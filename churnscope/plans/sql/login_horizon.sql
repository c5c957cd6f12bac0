-- login_horizon, over the views of common/events.sql
SELECT max(wall) AS horizon, max(utc) AS utc_horizon FROM ev WHERE log_type = 'LOGIN'
