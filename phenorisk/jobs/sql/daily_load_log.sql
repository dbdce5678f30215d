-- Both loads for 20 July from the payloads fetched by then, and again for 21 July from all, counted per source.
WITH early_weather AS MATERIALIZED (
    FROM weather_payloads WHERE fetched_at < DATE '2025-07-21'
), early_forecasts AS MATERIALIZED (
    FROM forecast_payloads WHERE fetched_at < DATE '2025-07-21'
), first_weather AS MATERIALIZED (
    FROM (WITH weather_payloads AS (FROM early_weather) FROM $incremental_weather_load)
    WHERE NOT loaded OR obs_date < DATE '2025-07-20'
), arrivals AS MATERIALIZED (
    SELECT DISTINCT if(p.fetched_at < DATE '2025-07-21', 0, 1) AS run, feed, payload_id, p.source_id, reason
    FROM (
        SELECT 'weather' AS feed, payload_id, station_id AS source_id, fetched_at FROM weather_payloads
        UNION ALL
        SELECT 'forecast', payload_id, municipality_id, fetched_at FROM forecast_payloads
    ) AS p LEFT JOIN $rejected_payloads USING (feed, payload_id)
), stored AS (
    SELECT 0 AS run, 'weather' AS feed, station_id AS source_id, obs_date AS day, loaded AS written FROM first_weather
    UNION ALL
    SELECT 1, 'weather', station_id, obs_date, loaded
    FROM (WITH weather_daily AS (SELECT * EXCLUDE (loaded) FROM first_weather) FROM $incremental_weather_load)
    UNION ALL
    SELECT 0, 'forecast', municipality_id, forecast_date, payload_id IS NOT NULL
    FROM (WITH forecast_payloads AS (FROM early_forecasts) FROM $forecast_ingest)
    UNION ALL
    SELECT 1, 'forecast', municipality_id, forecast_date,
        payload_id IN (SELECT payload_id FROM arrivals WHERE run = 1 AND feed = 'forecast')
    FROM $forecast_ingest
), logged AS (
    SELECT unnest([0, 1]) AS run, 'weather' AS feed, station_id AS source_id FROM stations
    UNION
    SELECT unnest([0, 1]), 'forecast', municipality_id FROM municipalities
    UNION
    SELECT run, feed, source_id FROM arrivals
)
SELECT DATE '2025-07-20' + run AS run_date, feed, source_id, coalesce(arrived, 0) AS new_payloads,
    coalesce(rejected, 0) AS unusable, coalesce(added, 0) AS rows_written, coalesce(held, 0) AS stored_rows, last_date
FROM logged
LEFT JOIN (
    SELECT run, feed, source_id, count(*) AS arrived, count(reason) AS rejected FROM arrivals GROUP BY ALL
) USING (run, feed, source_id)
LEFT JOIN (
    SELECT run, feed, source_id, count(*) FILTER (written) AS added, count(*) AS held, max(day) AS last_date
    FROM stored GROUP BY ALL
) USING (run, feed, source_id)
