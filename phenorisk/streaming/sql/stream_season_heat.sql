-- Each station's phenology on its last stored day of every year.
SELECT station_id, year, count(*) OVER season::INTEGER AS stored_days, obs_date AS last_date,
    dd_cum, generation, dev_days
FROM $season_phenology
WINDOW season AS (PARTITION BY station_id, year)
QUALIFY obs_date = max(obs_date) OVER season
