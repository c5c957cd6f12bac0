-- province_parse_compare, over the views of common/events.sql
SELECT u.account, u.address, u.province AS warehouse_province, e.province AS exploration_province,
       coalesce(u.province = e.province, false) AS agree
FROM (SELECT *, row_number() OVER () AS rid FROM user_location) u
JOIN (SELECT *, row_number() OVER () AS rid FROM expl_signup) e ON u.rid = e.rid
