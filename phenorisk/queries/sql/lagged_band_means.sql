-- Band means, by pairing every day with each earlier day of its bands.
WITH days AS MATERIALIZED (
    SELECT * FROM $station_days JOIN $season_phenology USING (station_id, obs_date)
), bands(band, opens, closes) AS (
    VALUES ('near', 28, 7), ('far', 64, 29)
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
)
SELECT station_id, obs_date,
    max(COLUMNS(* EXCLUDE (station_id, obs_date, band))) FILTER (band = 'near') AS 'near_\0',
    max(COLUMNS(* EXCLUDE (station_id, obs_date, band))) FILTER (band = 'far') AS 'far_\0'
FROM means
GROUP BY station_id, obs_date
