-- Stored weather from 2005 through the run date, with each station's dates numbered.
SELECT *, dense_rank() OVER (PARTITION BY station_id ORDER BY obs_date)::INTEGER AS day_no
FROM weather_daily
WHERE obs_date BETWEEN DATE '2005-01-01' AND DATE '2025-07-21'
