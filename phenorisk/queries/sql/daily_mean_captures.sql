-- The mean count per municipality and day.
SELECT municipality_id, capture_date, count(*) AS entries, avg(moths) AS mean_moths
FROM captures JOIN plots USING (plot_id)
WHERE municipality_id IS NOT NULL AND capture_date BETWEEN DATE '2005-01-01' AND DATE '2025-07-21'
GROUP BY ALL
