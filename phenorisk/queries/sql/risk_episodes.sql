-- Unbroken spells of risk, numbered by counting the breaks before each row.
WITH breaks AS (
    SELECT *, if(lag(at_risk) OVER days = 1 AND risk_date - lag(risk_date) OVER days <= 7, 0, 1) AS opens
    FROM $prediction_history
    WINDOW days AS (PARTITION BY municipality_id ORDER BY risk_date)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY municipality_id ORDER BY risk_date) AS episode FROM breaks
)
SELECT municipality_id, min(risk_date) AS start_date, max(risk_date) AS end_date, count(*)::INTEGER AS published_days,
    max(probability) AS peak_probability, first(risk_date ORDER BY probability DESC, risk_date) AS peak_date
FROM numbered
WHERE at_risk = 1
GROUP BY municipality_id, episode
