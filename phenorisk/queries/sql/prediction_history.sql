-- One row per municipality and date, without failed estimates.
SELECT municipality_id, risk_date, max(probability) AS probability, max(detected) AS detected, max(at_risk) AS at_risk,
    count(*) AS stored_rows
FROM predictions
WHERE probability IS NOT NULL
GROUP BY ALL
