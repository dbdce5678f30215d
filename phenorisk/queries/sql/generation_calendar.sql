-- The dates of each generation, and its start against the same generation in earlier years.
WITH flights AS MATERIALIZED (
    SELECT station_id, year, generation, min(obs_date) AS first_date, max(obs_date) AS last_date,
        count(*)::INTEGER AS stored_days, max(dev_days) AS dev_days
    FROM $season_phenology
    WHERE generation >= 1
    GROUP BY ALL
)
SELECT *,
    dayofyear(first_date) - (
        SELECT avg(dayofyear(e.first_date)) FROM flights AS e
        WHERE e.station_id = f.station_id AND e.generation = f.generation AND e.year < f.year
    ) AS shift_days
FROM flights AS f
