-- The three nearest donors of each municipality without traps, by comparing all pairs.
SELECT municipality_id,
    row_number() OVER (PARTITION BY municipality_id ORDER BY distance, donor_id)::INTEGER AS donor_rank,
    donor_id, distance
FROM $climate_distances
WHERE NOT donor
QUALIFY donor_rank <= 3
