-- The training rows as z-scores.
SELECT municipality_id, obs_date, label,
    (COLUMNS(* EXCLUDE (municipality_id, obs_date, label))
        - avg(COLUMNS(* EXCLUDE (municipality_id, obs_date, label))) OVER ())
    / if(
        stddev_pop(COLUMNS(* EXCLUDE (municipality_id, obs_date, label))) OVER () < 1e-9,
        1,
        stddev_pop(COLUMNS(* EXCLUDE (municipality_id, obs_date, label))) OVER ()
    ) AS 'z_\0'
FROM $training_rows
