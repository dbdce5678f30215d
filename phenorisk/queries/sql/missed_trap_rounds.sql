-- Every plot's missed rounds per year, from a list of all the Mondays, Wednesdays and Fridays of its season.
WITH served AS MATERIALIZED (
    SELECT DISTINCT plot_id, municipality_id, capture_date - [0, 1, 0, 1, 0, 1, 2][isodow(capture_date)] AS first_day
    FROM captures JOIN plots USING (plot_id)
    WHERE municipality_id IS NOT NULL AND capture_date BETWEEN DATE '2005-01-01' AND DATE '2025-07-21'
), season_days AS (
    SELECT municipality_id, year(first_day)::INTEGER AS year,
        unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 DAY))::DATE AS first_day
    FROM served
    GROUP BY municipality_id, year(served.first_day)
), due AS (
    SELECT plot_id, year, season_days.municipality_id, first_day, served.plot_id IS NULL AS missed,
        count(served.plot_id) OVER (PARTITION BY plot_id, year ORDER BY first_day) AS served_so_far
    FROM (SELECT DISTINCT plot_id, municipality_id, year(first_day)::INTEGER AS year FROM served)
    JOIN season_days USING (municipality_id, year)
    LEFT JOIN served USING (plot_id, first_day)
    WHERE isodow(first_day) IN (1, 3, 5)
), runs AS (
    SELECT plot_id, year, municipality_id, served_so_far, count(*) AS rounds, count(*) FILTER (missed) AS misses,
        min(first_day) FILTER (missed) AS miss_from
    FROM due
    GROUP BY ALL
)
SELECT plot_id, year, municipality_id, sum(rounds)::INTEGER AS rounds_due, sum(misses)::INTEGER AS rounds_missed,
    max(misses)::INTEGER AS longest_miss, first(miss_from ORDER BY misses DESC, miss_from) AS miss_from
FROM runs
GROUP BY ALL
