-- The climate features of all municipalities with weather on the last capture date, as z-scores.
WITH climate AS (
    SELECT municipality_id, dd_cum, week, dev_days, COLUMNS('^(past|next|near|far)_')
    FROM $scoring_features
    WHERE obs_date = (SELECT max(capture_date) FROM captures)
)
SELECT municipality_id,
    EXISTS (FROM plots JOIN captures USING (plot_id) WHERE plots.municipality_id = climate.municipality_id) AS donor,
    coalesce(
        CASE WHEN stddev_pop(COLUMNS(* EXCLUDE (municipality_id))) OVER () >= 1e-9
            THEN (COLUMNS(* EXCLUDE (municipality_id)) - avg(COLUMNS(* EXCLUDE (municipality_id))) OVER ())
                / stddev_pop(COLUMNS(* EXCLUDE (municipality_id))) OVER ()
        END,
        0
    ) AS 'z_\0'
FROM climate
