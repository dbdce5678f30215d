-- Fetched days up to each station's last stored one, compared with the stored day measurement by measurement.
WITH fetched AS (
    SELECT station_id, obs_date, [*COLUMNS(* EXCLUDE (station_id, obs_date, fetched_at))] AS new FROM $weather_ingest
), kept AS (
    SELECT station_id, obs_date, [*COLUMNS(* EXCLUDE (station_id, obs_date, stored_rows))] AS old FROM $station_days
), compared AS (
    SELECT station_id, obs_date, old IS NULL AS missing,
        [
            name FOR name, i IN [
                'temp_max', 'temp_mean', 'temp_min', 'soil_max', 'soil_mean', 'soil_min',
                'rh_max', 'rh_mean', 'rh_min', 'rain', 'radiation', 'wind_max', 'wind_mean'
            ]
            IF (new[i] IS NULL) != (old[i] IS NULL) OR abs(new[i] - old[i]) > 0.001
        ] AS names
    FROM fetched LEFT JOIN kept USING (station_id, obs_date)
    WHERE obs_date <= (SELECT max(obs_date) FROM weather_daily AS w WHERE w.station_id = fetched.station_id)
)
SELECT station_id, obs_date,
    CASE WHEN missing THEN 'missing' WHEN len(names) > 0 THEN 'differs' ELSE 'same' END AS status,
    CASE WHEN NOT missing THEN coalesce(array_to_string(names, ','), '') END AS changed
FROM compared
