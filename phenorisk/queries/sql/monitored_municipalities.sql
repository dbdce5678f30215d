-- Each listed municipality's trap activity.
SELECT municipality_id, count(capture_id) > 0 AS monitored, count(DISTINCT plot_id) AS active_plots,
    min(capture_date) AS first_capture, max(capture_date) AS last_capture, as_of,
    (as_of - last_capture)::INTEGER AS idle_days
FROM (SELECT max(capture_date) AS as_of FROM captures), municipalities
LEFT JOIN (FROM plots JOIN captures USING (plot_id)) USING (municipality_id)
GROUP BY municipality_id, as_of
