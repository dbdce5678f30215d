-- Each municipality's worst values per visit day, with those of earlier visit days.
WITH days AS (
    SELECT municipality_id, capture_date, max(label) AS label, max(capped_sum) AS capped_sum, max(moths) AS moths_1
    FROM $capture_labels
    GROUP BY ALL
)
SELECT *,
    lag(moths_1, 1, 0) OVER visits AS moths_2,
    lag(moths_1, 2, 0) OVER visits AS moths_3,
    lag(moths_1, 3, 0) OVER visits AS moths_4,
    lag(moths_1, 4, 0) OVER visits AS moths_5,
    lag(moths_1, 5, 0) OVER visits AS moths_6,
    if(year(lag(capture_date, 4) OVER visits) = year(capture_date), lag(label, 5, 0) OVER visits, 0) AS label_lag_1,
    if(year(lag(capture_date, 7) OVER visits) = year(capture_date), lag(label, 8, 0) OVER visits, 0) AS label_lag_2
FROM days
WINDOW visits AS (PARTITION BY municipality_id ORDER BY capture_date)
