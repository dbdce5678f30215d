-- The stored forecasts of listed municipalities, with their dates numbered.
SELECT f.*, dense_rank() OVER (PARTITION BY municipality_id ORDER BY forecast_date)::INTEGER AS day_no,
    municipality_name, station_id, place
FROM forecasts AS f
JOIN municipalities USING (municipality_id)
LEFT JOIN stations USING (station_id)
