-- The unusable replies of both services.
SELECT 'weather' AS feed, payload_id, station_id AS source_id, fetched_at, reason, length(body)::INTEGER AS body_chars
FROM $station_replies
WHERE reason IS NOT NULL
UNION ALL
SELECT 'forecast', payload_id, municipality_id, fetched_at, reason, length(body)::INTEGER
FROM $forecast_replies
WHERE reason IS NOT NULL
