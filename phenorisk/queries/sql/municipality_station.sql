-- The recorded distance between each municipality and its own station.
SELECT municipality_id, municipality_name, m.altitude_m, station_id, place, distance_km, altitude_diff_m,
    '26' || repeat('0', 3 - length(municipality_id::VARCHAR)) || municipality_id AS forecast_code
FROM municipalities AS m
JOIN station_distances USING (municipality_id, station_id)
JOIN stations USING (station_id)
