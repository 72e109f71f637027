-- brute force: for every day with users, count users on the trailing 7 and 30 days
WITH ud AS (SELECT DISTINCT user_id, user_identifier, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day FROM (SELECT k.user_id, e.* FROM analytics_events e JOIN api_keys k ON e.api_key = k."key" WHERE e.user_identifier IS NOT NULL)),
days AS (SELECT user_id, day, count(*) AS dau FROM ud
         WHERE day BETWEEN DATE '2025-05-02' AND DATE '2025-06-01' GROUP BY 1, 2),
fs AS (SELECT user_id, user_identifier, CAST(min(event_timestamp) AT TIME ZONE 'UTC' AS DATE) AS fday FROM (SELECT k.user_id, e.* FROM analytics_events e JOIN api_keys k ON e.api_key = k."key" WHERE e.user_identifier IS NOT NULL) GROUP BY 1, 2),
nw AS (SELECT user_id, fday AS day, count(*) AS n FROM fs GROUP BY 1, 2)
SELECT d.user_id, d.day AS date, d.dau,
  (SELECT count(DISTINCT u.user_identifier) FROM ud u WHERE u.user_id = d.user_id
     AND u.day BETWEEN d.day - 6 AND d.day) AS wau,
  (SELECT count(DISTINCT u.user_identifier) FROM ud u WHERE u.user_id = d.user_id
     AND u.day BETWEEN d.day - 29 AND d.day) AS mau,
  coalesce(nw.n, 0) AS new_users, greatest(0, d.dau - coalesce(nw.n, 0)) AS returning_users
FROM days d LEFT JOIN nw ON nw.user_id = d.user_id AND nw.day = d.day
