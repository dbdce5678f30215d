-- Published risk against the label of the latest visit of the week before.
SELECT risk_date,
    count(*) FILTER (at_risk = 1 AND label = 1) AS hits,
    count(*) FILTER (at_risk = 1 AND label = 0) AS false_alarms,
    count(*) FILTER (at_risk != 1 AND label = 1) AS misses,
    count(*) FILTER (at_risk != 1 AND label = 0) AS quiet,
    avg((probability - label) ** 2) AS brier
FROM $prediction_history AS p
ASOF JOIN $capture_day_lags AS v ON v.municipality_id = p.municipality_id AND risk_date >= capture_date
WHERE risk_date - capture_date <= 7
GROUP BY ALL
