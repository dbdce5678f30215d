-- Each municipality's model input on the last capture date. The second name hides all other years' weather.
WITH today AS (
    SELECT max(capture_date) AS as_of FROM captures
), weather_daily AS (
    SELECT w.* FROM weather_daily AS w, today WHERE year(obs_date) = year(as_of) AND obs_date <= as_of
), days AS MATERIALIZED (
    SELECT *, as_of - obs_date AS age, age BETWEEN 7 AND 28 AS near, age BETWEEN 29 AND 64 AS far,
        max(if(age = 7, generation, NULL)) OVER (PARTITION BY station_id) AS near_generation,
        max(if(age = 29, generation, NULL)) OVER (PARTITION BY station_id) AS far_generation
    FROM today, $station_days JOIN $season_phenology USING (station_id, obs_date)
), bands AS (
    SELECT station_id, max(obs_date) AS obs_date,
        avg(if(generation != near_generation, 0, dd_cum)) FILTER (near) AS near_dd_cum,
        avg(radiation) FILTER (near) AS near_radiation,
        avg(rh_mean) FILTER (near) AS near_rh_mean,
        avg(temp_mean) FILTER (near) AS near_temp_mean,
        avg(if(generation != far_generation, 0, dd_cum)) FILTER (far) AS far_dd_cum,
        avg(temp_mean) FILTER (far) AS far_temp_mean,
        avg(radiation) FILTER (far) AS far_radiation,
        avg(rh_mean) FILTER (far) AS far_rh_mean
    FROM days
    GROUP BY station_id
), outlook AS (
    SELECT municipality_id, avg(temp_min) AS next_temp_min, avg(temp_max) AS next_temp_max,
        avg(temp_mean) AS next_temp_mean, avg(rh_mean) AS next_rh_mean, avg(wind_mean) AS next_wind_mean
    FROM forecasts
    GROUP BY ALL
), visits AS (
    SELECT municipality_id, capture_date, max(moths) AS moths
    FROM today, captures JOIN plots USING (plot_id)
    WHERE as_of - capture_date <= 30
    GROUP BY ALL
), lags AS (
    SELECT municipality_id,
        CASE
            WHEN count(capture_date) = 0 THEN [0, 0, 0, 0, 0, 0]
            WHEN bool_or(obs_date - capture_date BETWEEN 0 AND 7)
                THEN list(moths ORDER BY capture_date DESC) FILTER (capture_date <= obs_date)
        END AS n
    FROM municipalities JOIN bands USING (station_id) LEFT JOIN visits USING (municipality_id)
    GROUP BY municipality_id
)
SELECT municipality_id, altitude_m, obs_date, year, week, generation, dev_days, dd_cum,
    past_temp_min, past_temp_max, past_temp_mean, past_rh_mean, past_wind_mean,
    outlook.* EXCLUDE (municipality_id), bands.* EXCLUDE (station_id, obs_date),
    n[1] AS moths_1, n[2] AS moths_2, n[3] AS moths_3, n[4] AS moths_4, n[5] AS moths_5, n[6] AS moths_6
FROM municipalities
JOIN bands USING (station_id)
JOIN days USING (station_id, obs_date)
JOIN $weekly_weather_means USING (station_id, obs_date)
JOIN lags USING (municipality_id)
LEFT JOIN outlook USING (municipality_id)
