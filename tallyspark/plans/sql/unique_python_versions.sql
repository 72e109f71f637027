SELECT api_key, count(DISTINCT regexp_replace(python_version, '^([0-9]+\.[0-9]+).*$', '\1', 's')) AS unique_python_versions
FROM analytics_events WHERE event_timestamp >= TIMESTAMPTZ '2025-05-02 00:00:00+00' GROUP BY 1
