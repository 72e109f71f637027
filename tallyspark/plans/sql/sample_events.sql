SELECT api_key, rank, ((event_timestamp) AT TIME ZONE 'UTC') AS event_timestamp, package_version, python_version FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY api_key ORDER BY received_at DESC, id) AS INTEGER) AS rank
  FROM analytics_events) WHERE rank <= 5
