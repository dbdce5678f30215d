-- The training table built afresh from the repaired weather and the edited captures.
WITH repaired AS MATERIALIZED (
    SELECT * EXCLUDE (loaded) FROM $weather_repair_replay
), edited AS MATERIALIZED (
    SELECT * FROM $delete_captures
    UNION ALL
    SELECT * EXCLUDE (edit_id) FROM $append_captures WHERE edit_id IS NOT NULL
)
SELECT * FROM (WITH weather_daily AS (FROM repaired), captures AS (FROM edited) SELECT * FROM $training_features)
