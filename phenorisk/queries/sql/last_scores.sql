-- Each donor's latest published score that came from traps.
SELECT municipality_id, probability, detected
FROM $prediction_history JOIN $climate_vectors USING (municipality_id)
WHERE donor AND detected IS NOT NULL AND risk_date <= (SELECT max(capture_date) FROM captures)
QUALIFY risk_date = max(risk_date) OVER (PARTITION BY municipality_id)
