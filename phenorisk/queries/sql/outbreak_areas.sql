-- Connected areas at risk, by following links of up to 8 km from every place that has no lower neighbour.
WITH RECURSIVE places AS MATERIALIZED (
    SELECT risk_date, municipality_id, radians(lat) AS north, radians(lon) AS east
    FROM $prediction_history JOIN municipalities USING (municipality_id)
    WHERE at_risk = 1 AND lat IS NOT NULL AND lon IS NOT NULL
), links AS MATERIALIZED (
    SELECT risk_date, a.municipality_id, b.municipality_id AS other
    FROM places AS a JOIN places AS b USING (risk_date)
    WHERE sin((b.north - a.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2
        <= sin(8 / 6371 / 2) ** 2
), reached(risk_date, municipality_id, origin) AS (
    SELECT risk_date, municipality_id, municipality_id FROM links GROUP BY ALL HAVING min(other) = municipality_id
    UNION
    SELECT risk_date, other, origin FROM reached JOIN links USING (risk_date, municipality_id) WHERE origin < other
)
SELECT risk_date, municipality_id, min(origin) AS area_id,
    count(*) OVER (PARTITION BY risk_date, min(origin)) AS area_size
FROM reached
GROUP BY risk_date, municipality_id
