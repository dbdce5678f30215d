-- Extreme temperatures that most stations within 50 km contradict by over 8 degrees, by comparing all pairs.
WITH readings AS MATERIALIZED (
    SELECT station_id, obs_date, measure, reading
    FROM $station_days UNPIVOT (reading FOR measure IN (temp_max, temp_min))
), pairs AS (
    SELECT a.station_id, b.station_id AS peer_id
    FROM stations AS a, stations AS b
    WHERE a.station_id != b.station_id AND a.lat + a.lon + b.lat + b.lon IS NOT NULL
        AND round(2 * 6371 * asin(sqrt(least(
            sin(radians(b.lat - a.lat) / 2) ** 2
                + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2,
            1
        ))), 6) <= 50
)
SELECT own.station_id, own.obs_date, own.measure, own.reading, count(*)::INTEGER AS peers,
    (count(*) FILTER (round(abs(own.reading - peer.reading), 6) > 8))::INTEGER AS disagreeing,
    median(peer.reading) AS peer_median
FROM readings AS own
JOIN pairs ON pairs.station_id = own.station_id
JOIN readings AS peer ON peer.station_id = peer_id AND peer.obs_date = own.obs_date AND peer.measure = own.measure
GROUP BY ALL
HAVING disagreeing >= 2 AND 2 * disagreeing > peers
