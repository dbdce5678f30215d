-- The weeks in which a listed plot caught three moths or more.
SELECT plot_id, date_trunc('week', capture_date)::DATE AS week_start, municipality_id,
    count(*) AS entries, sum(moths)::BIGINT AS total_moths
FROM captures JOIN plots USING (plot_id)
GROUP BY ALL
HAVING sum(moths) >= 3
