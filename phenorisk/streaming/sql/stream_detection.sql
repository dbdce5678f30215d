-- Each municipality's greatest counts on its last three trap days.
WITH days AS (
    SELECT municipality_id, capture_date, max(moths) AS moths
    FROM captures JOIN plots USING (plot_id)
    WHERE municipality_id IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT municipality_id, max(capture_date) AS last_capture, list(moths ORDER BY capture_date DESC) AS n
    FROM days
    GROUP BY ALL
)
SELECT municipality_id, last_capture, n[1] AS moths_1, n[2] AS moths_2, n[3] AS moths_3,
    (list_sum(n[1:3]) >= 3)::INTEGER AS detected
FROM series
