-- The training table. The first two names hide the input tables from the statements used below them.
WITH weather_daily AS (
    SELECT * FROM weather_daily WHERE obs_date BETWEEN DATE '2005-01-01' AND DATE '2025-07-21'
), captures AS (
    SELECT * FROM captures WHERE capture_date BETWEEN DATE '2005-01-01' AND DATE '2025-07-21'
), days AS (
    SELECT * FROM municipalities
    JOIN $season_phenology USING (station_id)
    JOIN $weekly_weather_means USING (station_id, obs_date)
    JOIN $lagged_band_means USING (station_id, obs_date)
)
SELECT days.municipality_id, altitude_m, obs_date, year, week, generation, dev_days, dd_cum,
    past_temp_min, past_temp_max, past_temp_mean, past_rh_mean, past_wind_mean,
    next_temp_min, next_temp_max, next_temp_mean, next_rh_mean, next_wind_mean,
    near_dd_cum, near_radiation, near_rh_mean, near_temp_mean, far_dd_cum, far_temp_mean, far_radiation, far_rh_mean,
    moths_1, moths_2, moths_3, moths_4, moths_5, moths_6, capped_sum, label
FROM days
ASOF JOIN $capture_day_lags AS visits ON visits.municipality_id = days.municipality_id AND obs_date >= capture_date
WHERE obs_date - capture_date <= 7
