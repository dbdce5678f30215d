-- Plots with several captures on one date.
SELECT plot_id, capture_date, count(*) AS entries, count(DISTINCT moths) AS distinct_counts,
    min(moths) AS least_moths, max(moths) AS most_moths,
    min(capture_id) AS first_capture_id, max(capture_id) AS last_capture_id
FROM captures
GROUP BY ALL
HAVING count(*) > 1
