WITH e AS (SELECT api_key, user_identifier, event_timestamp,
             CAST(regexp_extract(python_version, '^([0-9]+)\.([0-9]+)', 1) AS HUGEINT) AS major,
             CAST(regexp_extract(python_version, '^([0-9]+)\.([0-9]+)', 2) AS HUGEINT) AS minor
           FROM analytics_events
           WHERE user_identifier IS NOT NULL AND regexp_matches(python_version, '^[0-9]+\.[0-9]+')
             AND event_timestamp >= '2025-05-02' AND event_timestamp < '2025-06-02'),
u AS (SELECT api_key, user_identifier, max((event_timestamp, major, minor)) AS latest FROM e GROUP BY ALL),
v AS (SELECT api_key, latest[2] AS major, latest[3] AS minor, count(*) AS users FROM u GROUP BY ALL)
SELECT api_key, major || '.' || minor AS python_version, users,
  CAST(sum(users) OVER (PARTITION BY api_key ORDER BY major, minor) AS BIGINT) AS users_left_behind,
  sum(users) OVER (PARTITION BY api_key ORDER BY major, minor) * 100.0 / sum(users) OVER (PARTITION BY api_key) AS percent_left_behind
FROM v
