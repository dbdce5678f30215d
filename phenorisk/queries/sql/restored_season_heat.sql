-- Season heat with and without the estimated days, which stand in for stored weather to get their degree-days.
WITH missing AS (
    SELECT station_id, date_from + unnest(range(missing_days))::INTEGER AS obs_date FROM $weather_gaps
), estimates AS MATERIALIZED (
    SELECT station_id, obs_date, sources, round(round(COLUMNS(['temp_max', 'temp_min']), 8)::DECIMAL(18, 8), 1)::DOUBLE
    FROM missing LEFT JOIN $weather_gap_fill USING (station_id, obs_date)
), lost AS (
    SELECT station_id, year(obs_date)::INTEGER AS year, count(*) AS missing_days,
        count(*) FILTER (sources > 0) AS estimated_days, sum(dd) AS dd
    FROM estimates JOIN (WITH weather_daily AS (FROM estimates) FROM $degree_days) USING (station_id, obs_date)
    GROUP BY ALL
), seasons AS (
    SELECT lost.* EXCLUDE (dd), round(10 * coalesce(dd_cum, 0)) AS measured, measured + round(10 * dd) AS restored
    FROM lost LEFT JOIN $stream_season_heat USING (station_id, year)
)
SELECT * EXCLUDE (measured, restored),
    measured / 10 AS dd_cum, (floor((measured - 1000) / 6000) + 1)::INTEGER AS generation,
    restored / 10 AS restored_dd_cum, (floor((restored - 1000) / 6000) + 1)::INTEGER AS restored_generation
FROM seasons
