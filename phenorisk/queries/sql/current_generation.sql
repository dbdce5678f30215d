-- Each municipality's latest phenology of the season, up to the last capture date.
WITH latest AS (
    SELECT * FROM $season_phenology, (SELECT max(capture_date) AS as_of FROM captures)
    WHERE year = year(as_of) AND obs_date <= as_of
    QUALIFY obs_date = max(obs_date) OVER (PARTITION BY station_id)
)
SELECT municipality_id, station_id, obs_date, dd_cum, generation, dev_days, (as_of - obs_date)::INTEGER AS stale_days,
    round(100 + 600 * generation - dd_cum, 1) AS dd_to_next
FROM municipalities LEFT JOIN latest USING (station_id)
