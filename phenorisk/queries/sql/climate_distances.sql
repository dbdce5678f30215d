-- The climate distance from every municipality to every donor.
WITH vectors AS MATERIALIZED (
    SELECT municipality_id, donor, [*COLUMNS('^z_')] AS vector FROM $climate_vectors
)
SELECT a.municipality_id, a.donor, b.municipality_id AS donor_id,
    round(list_distance(a.vector, b.vector), 9) AS distance
FROM vectors AS a, vectors AS b
WHERE b.donor
