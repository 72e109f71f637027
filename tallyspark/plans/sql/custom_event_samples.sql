SELECT user_id, entry_point, rank, id, ((event_timestamp) AT TIME ZONE 'UTC') AS event_timestamp, extra_data FROM (
  SELECT k.user_id, e.entry_point, e.id, e.event_timestamp, e.extra_data,
    CAST(row_number() OVER (PARTITION BY k.user_id, e.entry_point ORDER BY e.event_timestamp DESC, e.id) AS INTEGER) AS rank
  FROM analytics_events e JOIN api_keys k ON e.api_key = k."key" WHERE e.entry_point IS NOT NULL AND e.extra_data IS NOT NULL) WHERE rank <= 10
