-- Mean and population deviation of each model feature.
WITH features AS (
    SELECT COLUMNS(* EXCLUDE (municipality_id, obs_date, label))::DOUBLE FROM $training_rows
), long AS (
    SELECT unnest(range(1, 30))::INTEGER AS feature_no, unnest(json_keys(to_json(features))) AS feature,
        unnest([*COLUMNS(*)]) AS value
    FROM features
)
SELECT feature_no, feature, count(*) AS training_rows, avg(value) AS centre,
    if(stddev_pop(value) < 1e-9, 1, stddev_pop(value)) AS spread
FROM long
GROUP BY ALL
