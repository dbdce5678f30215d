-- The stored weather, plus each listed station's fetched days after its last stored one and before the run date.
SELECT *, false AS loaded FROM weather_daily
UNION ALL
SELECT * EXCLUDE (fetched_at), true
FROM $weather_ingest AS fetched
WHERE station_id IN (SELECT station_id FROM stations)
    AND obs_date < DATE '2025-07-21'
    AND NOT EXISTS (FROM weather_daily AS w WHERE w.station_id = fetched.station_id AND w.obs_date >= fetched.obs_date)
