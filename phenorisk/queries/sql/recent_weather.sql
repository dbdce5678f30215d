-- Each station's 30 latest rows.
SELECT *,
    row_number() OVER (
        PARTITION BY station_id
        ORDER BY obs_date DESC, temp_max DESC, temp_mean DESC, temp_min DESC, soil_max DESC, soil_mean DESC,
            soil_min DESC, rh_max DESC, rh_mean DESC, rh_min DESC, rain DESC, radiation DESC, wind_max DESC,
            wind_mean DESC
    )::INTEGER AS recency
FROM weather_daily
QUALIFY recency <= 30
