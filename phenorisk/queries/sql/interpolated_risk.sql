-- The donors' last scores, and inverse-distance estimates for the municipalities without traps.
WITH scores AS MATERIALIZED (
    SELECT * FROM $last_scores
), risk AS (
    SELECT * FROM scores
    UNION ALL
    SELECT n.municipality_id,
        round(coalesce(avg(probability) FILTER (distance = 0), weighted_avg(probability, 1 / nullif(distance, 0))), 14),
        NULL
    FROM $nearest_donors AS n JOIN scores ON scores.municipality_id = donor_id
    GROUP BY n.municipality_id
)
SELECT municipality_id, (SELECT max(capture_date) FROM captures) AS risk_date, probability, detected,
    (probability >= 0.5)::INTEGER AS at_risk
FROM risk
