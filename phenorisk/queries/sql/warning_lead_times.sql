-- Runs of visit days at the alert level, each with the latest risk published in the seven days before it began.
WITH breaks AS (
    SELECT municipality_id, capture_date,
        if(capture_date - lag(capture_date) OVER days <= 7, 0, 1) AS opens
    FROM $capture_day_lags
    WHERE capped_sum = 3
    WINDOW days AS (PARTITION BY municipality_id ORDER BY capture_date)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY municipality_id ORDER BY capture_date) AS outbreak FROM breaks
), outbreaks AS (
    SELECT municipality_id, min(capture_date) AS onset_date, max(capture_date) AS end_date,
        count(*)::INTEGER AS confirmed_days
    FROM numbered
    GROUP BY municipality_id, outbreak
)
SELECT o.*, CASE WHEN h.at_risk IS NULL THEN 'unpublished' WHEN h.at_risk = 1 THEN 'warned' ELSE 'missed' END AS status,
    e.start_date AS warning_date, (onset_date - e.start_date)::INTEGER AS lead_days
FROM outbreaks AS o
LEFT JOIN $prediction_history AS h
    ON h.municipality_id = o.municipality_id AND risk_date BETWEEN onset_date - 7 AND onset_date - 1
LEFT JOIN $risk_episodes AS e ON e.municipality_id = o.municipality_id AND risk_date BETWEEN e.start_date AND e.end_date
QUALIFY row_number() OVER (PARTITION BY o.municipality_id, onset_date ORDER BY risk_date DESC) = 1
