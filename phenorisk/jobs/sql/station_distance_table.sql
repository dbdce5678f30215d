-- Each municipality's own station and those within 30 km.
SELECT * FROM $all_station_distances WHERE distance_km <= 30 OR assigned
