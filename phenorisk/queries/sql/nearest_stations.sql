-- Each municipality's three nearest stations with weather.
SELECT municipality_id,
    row_number() OVER (PARTITION BY municipality_id ORDER BY round(distance_km, 6), station_id)::INTEGER
        AS station_rank,
    station_id, round(distance_km, 6) AS distance_km, assigned
FROM $all_station_distances
WHERE station_id IN (SELECT station_id FROM weather_daily)
QUALIFY station_rank <= 3
