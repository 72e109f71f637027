SELECT CAST(row_number() OVER (ORDER BY received_at DESC, id DESC) AS INTEGER) AS rank, id, api_key, package_name,
  ((event_timestamp) AT TIME ZONE 'UTC') AS event_timestamp, ((received_at) AT TIME ZONE 'UTC') AS received_at
FROM analytics_events ORDER BY received_at DESC, id DESC LIMIT 100
