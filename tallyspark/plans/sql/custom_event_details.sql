-- event type user_login
WITH ev AS (SELECT k.user_id, e.* FROM analytics_events e JOIN api_keys k ON e.api_key = k."key" WHERE e.entry_point IS NOT NULL AND e.extra_data IS NOT NULL AND e.event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' AND e.event_timestamp < TIMESTAMPTZ '2025-06-02 00:00:00+00' AND e.entry_point = 'user_login'),
r AS (SELECT user_id, extra_data, row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC, id) AS rn FROM ev),
tot AS (SELECT user_id, count(*) AS n FROM ev GROUP BY 1),
smp AS (SELECT user_id, list(extra_data ORDER BY rn) AS samples FROM r WHERE rn <= 10 GROUP BY 1)
SELECT o.user_id, 'user_login' AS event_type, coalesce(tot.n, 0) AS total_count,
       coalesce(smp.samples, CAST([] AS VARCHAR[])) AS samples
FROM (SELECT DISTINCT user_id FROM api_keys) o LEFT JOIN tot USING (user_id) LEFT JOIN smp USING (user_id)
