-- Heat sums carried through the forecast, whose days stand in for stored weather to get their degree-days.
WITH forecast_heat AS (
    WITH weather_daily AS (
        SELECT municipality_id AS station_id, forecast_date AS obs_date, temp_max, temp_min FROM forecasts
    )
    SELECT station_id AS municipality_id, obs_date AS forecast_date, dd FROM $degree_days
), totals AS (
    SELECT municipality_id, forecast_date, dd, generation AS first_generation,
        round(10 * (dd_cum + sum(dd) OVER (PARTITION BY municipality_id ORDER BY forecast_date))) AS tenths,
        (floor((tenths - 1000) / 6000) + 1)::INTEGER AS reached
    FROM $current_generation JOIN forecast_heat USING (municipality_id)
    WHERE forecast_date > obs_date AND year(forecast_date) = year(obs_date)
)
SELECT municipality_id, forecast_date, dd, tenths / 10 AS dd_cum, reached AS generation,
    reached > lag(reached, 1, first_generation) OVER (PARTITION BY municipality_id ORDER BY forecast_date) AS begins
FROM totals
