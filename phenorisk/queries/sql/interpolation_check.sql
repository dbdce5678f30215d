-- Each scored donor estimated from its three nearest other scored donors.
WITH scores AS MATERIALIZED (
    SELECT * FROM $last_scores
), neighbours AS (
    SELECT d.municipality_id, own.probability AS stored_probability, other.probability, distance
    FROM $climate_distances AS d
    JOIN scores AS own ON own.municipality_id = d.municipality_id
    JOIN scores AS other ON other.municipality_id = donor_id
    WHERE donor_id != d.municipality_id
    QUALIFY row_number() OVER (PARTITION BY d.municipality_id ORDER BY distance, donor_id) <= 3
)
SELECT municipality_id, stored_probability,
    round(coalesce(avg(probability) FILTER (distance = 0), weighted_avg(probability, 1 / nullif(distance, 0))), 14)
        AS estimate,
    min(distance) AS nearest_distance,
    (estimate >= 0.5) = (stored_probability >= 0.5) AS same_class
FROM neighbours
GROUP BY municipality_id, stored_probability
