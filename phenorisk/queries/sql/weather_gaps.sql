-- Runs of absent dates between a station's stored days.
WITH steps AS (
    SELECT station_id, obs_date + 1 AS date_from,
        lead(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) - 1 AS date_to
    FROM (SELECT DISTINCT station_id, obs_date FROM weather_daily WHERE obs_date >= DATE '2005-01-01')
)
SELECT *, (date_to - date_from + 1)::INTEGER AS missing_days,
    EXISTS (
        FROM weather_repairs AS r
        WHERE repair_kind = 'reload' AND r.station_id = steps.station_id
            AND r.date_from <= steps.date_from AND r.date_to >= steps.date_to
    ) AS requested
FROM steps
WHERE date_from <= date_to
