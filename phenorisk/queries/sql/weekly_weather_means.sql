-- Means over each station's last seven and next seven rows.
WITH days AS (
    SELECT station_id, obs_date, temp_min, temp_max, temp_mean, rh_mean, wind_mean, radiation,
        temp_min + 0.7 * (temp_max - temp_min) AS twilight
    FROM $station_days
)
SELECT station_id, obs_date,
    coalesce(avg(COLUMNS(* EXCLUDE (station_id, obs_date))) OVER past, 0) AS 'past_\0',
    if(count(*) OVER coming = 7, coalesce(avg(COLUMNS(* EXCLUDE (station_id, obs_date))) OVER coming, 0), 0)
        AS 'next_\0'
FROM days
WINDOW past AS (PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
    coming AS (PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)
