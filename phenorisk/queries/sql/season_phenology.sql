-- Heat accumulated over the year, the generation it implies and that generation's warm days so far.
WITH totals AS (
    SELECT station_id, obs_date, year(obs_date)::INTEGER AS year, weekofyear(obs_date)::INTEGER AS week, dd,
        sum(round(dd * 10)) OVER (PARTITION BY station_id, year(obs_date) ORDER BY obs_date) AS tenths
    FROM $degree_days
), generations AS (
    SELECT * EXCLUDE (tenths), tenths / 10 AS dd_cum, (floor((tenths - 1000) / 6000) + 1)::INTEGER AS generation
    FROM totals
)
SELECT *, sum((dd > 0)::INTEGER) OVER (PARTITION BY station_id, year, generation ORDER BY obs_date)::INTEGER AS dev_days
FROM generations
