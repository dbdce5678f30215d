-- The haversine distance from every located municipality to every located station.
WITH pairs AS (
    SELECT municipality_id, s.station_id, m.altitude_m - s.altitude_m AS altitude_diff_m,
        m.station_id IS NOT DISTINCT FROM s.station_id AS assigned,
        sin(radians(s.lat - m.lat) / 2) ** 2
            + cos(radians(m.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - m.lon) / 2) ** 2 AS haversine
    FROM municipalities AS m, stations AS s
)
SELECT municipality_id, station_id, 2 * 6371 * asin(sqrt(least(haversine, 1))) AS distance_km, altitude_diff_m, assigned
FROM pairs
WHERE haversine IS NOT NULL
