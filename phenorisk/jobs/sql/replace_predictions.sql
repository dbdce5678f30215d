-- The prediction history with the interpolated risk in place of all rows of its date.
WITH batch AS MATERIALIZED (
    SELECT * FROM $interpolated_risk
)
SELECT * FROM predictions ANTI JOIN batch USING (risk_date)
UNION ALL
SELECT * FROM batch
