-- The municipalities without weather on the last capture date, after a load of their stations and any move.
WITH scoring AS (
    SELECT max(capture_date) AS as_of FROM captures
), cases AS MATERIALIZED (
    SELECT municipality_id, station_id AS old_station_id
    FROM municipalities AS m, scoring
    WHERE as_of IS NOT NULL
        AND NOT EXISTS (FROM weather_daily AS w WHERE w.station_id = m.station_id AND obs_date = as_of)
), after_load AS MATERIALIZED (
    FROM $incremental_weather_load WHERE NOT loaded OR station_id IN (SELECT old_station_id FROM cases)
), tallies AS MATERIALIZED (
    SELECT station_id, bool_or(obs_date = as_of) AS is_current, count(*) FILTER (loaded) AS days_loaded,
        count(DISTINCT obs_date) FILTER (year(obs_date) = year(as_of) AND obs_date <= as_of) AS season_days
    FROM after_load, scoring
    GROUP BY station_id
), nearest AS (
    SELECT municipality_id, station_id, round(distance_km, 6) AS distance_km
    FROM $all_station_distances
    WHERE station_id IN (SELECT station_id FROM tallies WHERE is_current)
    QUALIFY row_number() OVER (PARTITION BY municipality_id ORDER BY round(distance_km, 6), station_id) = 1
), outcomes AS MATERIALIZED (
    SELECT cases.municipality_id, old_station_id, coalesce(days_loaded, 0) AS days_loaded,
        CASE WHEN is_current THEN 'caught_up' WHEN nearest.station_id IS NULL THEN 'stranded' ELSE 'moved' END
            AS outcome,
        if(outcome = 'moved', nearest.station_id, old_station_id) AS station_id,
        if(outcome = 'moved', distance_km, NULL) AS distance_km
    FROM cases
    LEFT JOIN tallies ON tallies.station_id = old_station_id
    LEFT JOIN nearest ON nearest.municipality_id = cases.municipality_id
), seasons AS (
    WITH weather_daily AS (SELECT * EXCLUDE (loaded) FROM after_load),
        municipalities AS (SELECT municipality_id, station_id FROM outcomes)
    SELECT municipality_id, dd_cum, generation FROM $current_generation
)
SELECT outcomes.*, dd_cum, generation, coalesce(season_days, 0)::INTEGER AS season_days
FROM outcomes JOIN seasons USING (municipality_id) LEFT JOIN tallies USING (station_id)
