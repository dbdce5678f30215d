-- The last scores of the municipalities whose traps were read within a week, and estimates from them for all others.
WITH scores AS MATERIALIZED (
    SELECT * FROM $last_scores
    WHERE municipality_id IN (SELECT municipality_id FROM $monitored_municipalities WHERE idle_days <= 7)
), nearest AS (
    SELECT d.municipality_id, donor_id, distance, probability,
        row_number() OVER (PARTITION BY d.municipality_id ORDER BY distance, donor_id) AS donor_rank
    FROM $climate_distances AS d JOIN scores ON scores.municipality_id = donor_id
    WHERE d.municipality_id NOT IN (SELECT municipality_id FROM scores)
    QUALIFY donor_rank <= 3
), risk AS (
    SELECT *, NULL::BIGINT AS nearest_donor_id FROM scores
    UNION ALL
    SELECT municipality_id,
        round(coalesce(avg(probability) FILTER (distance = 0), weighted_avg(probability, 1 / nullif(distance, 0))), 14),
        NULL, arg_min(donor_id, donor_rank)
    FROM nearest
    GROUP BY municipality_id
)
SELECT municipality_id, (SELECT max(capture_date) FROM captures) AS risk_date, probability, detected,
    (probability >= 0.5)::INTEGER AS at_risk, nearest_donor_id
FROM risk
