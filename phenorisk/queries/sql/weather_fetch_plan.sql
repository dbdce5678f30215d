-- Each listed station's stored span and what remains to be fetched before the run date.
SELECT station_id, place, min(obs_date) AS first_date, max(obs_date) AS last_date,
    count(DISTINCT obs_date) AS stored_days, last_date + 1 AS fetch_from,
    if(last_date IS NULL, NULL, greatest(DATE '2025-07-21' - fetch_from, 0))::INTEGER AS days_behind
FROM stations LEFT JOIN weather_daily USING (station_id)
GROUP BY station_id, place
