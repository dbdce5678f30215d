-- All rows of each listed station's last date.
SELECT station_id, place, altitude_m, obs_date, temp_max, temp_mean, temp_min, rain, wind_mean
FROM weather_daily JOIN stations USING (station_id)
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY station_id)
