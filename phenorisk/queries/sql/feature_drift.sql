-- Each feature's mean over today's monitored municipalities, against training rows within ten days of the year.
WITH comparable AS (
    SELECT t.* EXCLUDE (capped_sum, label), abs(dayofyear(obs_date) - dayofyear(as_of)) AS apart
    FROM $training_features AS t SEMI JOIN $training_rows USING (municipality_id, obs_date),
        (SELECT max(capture_date) AS as_of FROM captures)
    WHERE apart <= 10 OR apart >= 355
), both_sides AS (
    SELECT * EXCLUDE (apart), false AS today FROM comparable
    UNION ALL
    SELECT s.*, true FROM $scoring_features AS s JOIN $monitored_municipalities USING (municipality_id) WHERE monitored
), features AS (
    SELECT today, COLUMNS(* EXCLUDE (today, municipality_id, altitude_m, obs_date))::DOUBLE FROM both_sides
)
SELECT feature, count(*) FILTER (today) AS scoring_rows, count(*) FILTER (today AND value IS NULL) AS null_rows,
    avg(value) FILTER (today) AS scoring_mean, avg(value) FILTER (NOT today) AS training_mean,
    CASE WHEN stddev_pop(value) FILTER (NOT today) >= 1e-9
        THEN (scoring_mean - training_mean) / stddev_pop(value) FILTER (NOT today) END AS shift
FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (today))))
GROUP BY feature
