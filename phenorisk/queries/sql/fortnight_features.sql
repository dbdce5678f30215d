-- The training table with fortnight bands. The first two names hide the input tables from the statements below.
WITH weather_daily AS (
    SELECT * FROM weather_daily WHERE obs_date BETWEEN DATE '2005-01-01' AND DATE '2025-07-21'
), captures AS (
    SELECT * FROM captures WHERE capture_date BETWEEN DATE '2005-01-01' AND DATE '2025-07-21'
), days AS MATERIALIZED (
    SELECT * FROM $station_days JOIN $generation_cycle USING (station_id, obs_date)
), bands(band, opens, closes) AS (
    VALUES (7, 21, 7), (21, 35, 22), (35, 49, 36), (49, 63, 50), (63, 77, 64)
), wanted AS (
    SELECT station_id, obs_date, band, obs_date - closes AS end_day,
        obs_date - unnest(range(closes, opens + 1))::INTEGER AS member
    FROM days, bands
), means AS (
    SELECT w.station_id, w.obs_date, band,
        avg(if(m.generation != e.generation, 0, m.dd_cum)) AS dd_cum,
        avg(m.radiation) AS radiation, avg(m.rh_mean) AS rh_mean, avg(m.temp_mean) AS temp_mean
    FROM wanted AS w
    LEFT JOIN days AS m ON m.station_id = w.station_id AND m.obs_date = member
    LEFT JOIN days AS e ON e.station_id = w.station_id AND e.obs_date = end_day
    GROUP BY ALL
), wide AS (
    SELECT station_id, obs_date,
        max(COLUMNS(* EXCLUDE (station_id, obs_date, band))) FILTER (band = 7) AS 'band7_\0',
        max(COLUMNS(* EXCLUDE (station_id, obs_date, band))) FILTER (band = 21) AS 'band21_\0',
        max(COLUMNS(* EXCLUDE (station_id, obs_date, band))) FILTER (band = 35) AS 'band35_\0',
        max(COLUMNS(* EXCLUDE (station_id, obs_date, band))) FILTER (band = 49) AS 'band49_\0',
        max(COLUMNS(* EXCLUDE (station_id, obs_date, band))) FILTER (band = 63) AS 'band63_\0'
    FROM means
    GROUP BY station_id, obs_date
), described AS (
    SELECT * FROM municipalities
    JOIN days USING (station_id)
    JOIN $weekly_weather_means USING (station_id, obs_date)
    JOIN wide USING (station_id, obs_date)
)
SELECT d.municipality_id, obs_date, year(obs_date)::INTEGER AS year, weekofyear(obs_date)::INTEGER AS week,
    generation, dev_days, dd_cum, capped_sum, label,
    past_temp_min, past_temp_max, past_twilight, past_rh_mean,
    next_temp_min, next_temp_max, next_twilight, next_rh_mean,
    COLUMNS('^band'), label_lag_1, label_lag_2
FROM described AS d
ASOF JOIN $capture_day_lags AS visits ON visits.municipality_id = d.municipality_id AND obs_date >= capture_date
WHERE obs_date - capture_date <= 7
