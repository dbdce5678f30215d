-- The settled training rows without a null feature, with the features in the model's order.
SELECT * FROM (
    SELECT municipality_id, obs_date, label, generation, year, dd_cum, week, dev_days,
        COLUMNS('^(past|next|near|far|moths)_')
    FROM $training_features
    WHERE obs_date <= DATE '2025-07-14'
)
WHERE COLUMNS(*) IS NOT NULL
