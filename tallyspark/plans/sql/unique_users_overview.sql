WITH pu AS (
  SELECT user_id, user_identifier, min(event_timestamp) AS fs,
    max(CASE WHEN event_timestamp BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2025-06-01 00:00:00+00' THEN 1 ELSE 0 END) AS dau,
    max(CASE WHEN event_timestamp BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 48 HOUR AND TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 24 HOUR THEN 1 ELSE 0 END) AS dau_p,
    max(CASE WHEN event_timestamp BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY AND TIMESTAMPTZ '2025-06-01 00:00:00+00' THEN 1 ELSE 0 END) AS wau,
    max(CASE WHEN event_timestamp BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 14 DAY AND TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY THEN 1 ELSE 0 END) AS wau_p,
    max(CASE WHEN event_timestamp BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2025-06-01 00:00:00+00' THEN 1 ELSE 0 END) AS mau,
    max(CASE WHEN event_timestamp BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 60 DAY AND TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 30 DAY THEN 1 ELSE 0 END) AS mau_p
  FROM (SELECT k.user_id, e.* FROM analytics_events e JOIN api_keys k ON e.api_key = k."key" WHERE e.user_identifier IS NOT NULL) GROUP BY 1, 2),
po AS (SELECT user_id, count(*) AS total_users, sum(dau) AS dau, sum(dau_p) AS dau_p, sum(wau) AS wau,
  sum(wau_p) AS wau_p, sum(mau) AS mau, sum(mau_p) AS mau_p,
  count(*) FILTER (WHERE fs BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' AND TIMESTAMPTZ '2025-06-01 00:00:00+00') AS new_today,
  count(*) FILTER (WHERE fs BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY AND TIMESTAMPTZ '2025-06-01 00:00:00+00') AS new_week,
  count(*) FILTER (WHERE fs BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2025-06-01 00:00:00+00') AS new_month
  FROM pu GROUP BY 1)
SELECT o.user_id, coalesce(total_users, 0) AS total_users, coalesce(dau, 0) AS dau, coalesce(wau, 0) AS wau,
  coalesce(mau, 0) AS mau, coalesce(new_today, 0) AS new_today, coalesce(new_week, 0) AS new_week,
  coalesce(new_month, 0) AS new_month,
  CASE WHEN dau_p > 0 THEN round((dau - dau_p) * 100.0 / dau_p, 2) END AS dau_growth,
  CASE WHEN wau_p > 0 THEN round((wau - wau_p) * 100.0 / wau_p, 2) END AS wau_growth,
  CASE WHEN mau_p > 0 THEN round((mau - mau_p) * 100.0 / mau_p, 2) END AS mau_growth
FROM (SELECT DISTINCT user_id FROM api_keys) o LEFT JOIN po USING (user_id)
