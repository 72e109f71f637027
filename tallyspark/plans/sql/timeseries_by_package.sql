WITH r AS (
  SELECT k.user_id, CAST(e.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, e.package_name, count(*) AS events,
         count(DISTINCT e.session_id) AS sessions
  FROM analytics_events e JOIN api_keys k ON e.api_key = k."key" WHERE e.event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND e.event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00' GROUP BY 1, 2, 3),
p AS (SELECT user_id, list_sort(list(DISTINCT package_name)) AS packages FROM r GROUP BY 1)
SELECT r.*, p.packages FROM r JOIN p USING (user_id)
