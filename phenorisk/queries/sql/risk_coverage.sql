-- How each municipality enters the risk map, read off the scoring rows and donors themselves.
SELECT municipality_id, station_id, monitored, obs_date AS weather_date,
    CASE
        WHEN monitored AND obs_date IS NOT NULL THEN 'scored'
        WHEN municipality_id IN (SELECT municipality_id FROM $nearest_donors) THEN 'interpolated'
        WHEN station_id IS NULL THEN 'no_station'
        WHEN obs_date IS NULL THEN 'no_weather'
        WHEN obs_date < as_of THEN 'stale_weather'
        ELSE 'no_donors'
    END AS coverage
FROM municipalities
JOIN $monitored_municipalities USING (municipality_id)
LEFT JOIN $scoring_features USING (municipality_id)
