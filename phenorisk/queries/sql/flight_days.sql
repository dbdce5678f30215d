-- Each visit day's catch with its phenology and its flight's running and final catch.
WITH days AS (
    SELECT municipality_id, year, generation, capture_date, dd_cum, count(*) AS entries, sum(moths) AS moths
    FROM captures
    JOIN plots USING (plot_id)
    JOIN municipalities AS m USING (municipality_id)
    JOIN $season_phenology AS p ON p.station_id = m.station_id AND obs_date = capture_date
    WHERE moths >= 0
    GROUP BY ALL
)
SELECT *,
    sum(moths) OVER (PARTITION BY municipality_id, year, generation ORDER BY capture_date) AS caught,
    sum(moths) OVER (PARTITION BY municipality_id, year, generation) AS total
FROM days
