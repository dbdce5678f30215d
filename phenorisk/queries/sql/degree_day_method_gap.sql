-- Season totals and generations under both degree-day methods.
WITH days AS (
    SELECT *,
        floor((sum(round(dd * 10)) OVER season - 1000) / 6000)
            != floor((sum(round(dd_triangle * 10)) OVER season - 1000) / 6000) AS differs
    FROM $degree_days
    WINDOW season AS (PARTITION BY station_id, year(obs_date) ORDER BY obs_date)
)
SELECT station_id, year(obs_date)::INTEGER AS year, count(*)::INTEGER AS stored_days,
    round(sum(dd), 1) AS dd_total, round(sum(dd_triangle), 1) AS triangle_total,
    count(*) FILTER (differs)::INTEGER AS differing_days, min(obs_date) FILTER (differs) AS first_difference,
    count(*) FILTER (dd > 24.3)::INTEGER AS excess_days
FROM days
GROUP BY ALL
