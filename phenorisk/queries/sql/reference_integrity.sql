-- Null and unlisted ids for each link between the tables.
WITH station AS (SELECT list(station_id) FROM stations),
municipality AS (SELECT list(municipality_id) FROM municipalities),
links(link, ids, listed) AS (
    VALUES
        ('municipalities.station_id', (SELECT list(station_id) FROM municipalities), (FROM station)),
        ('weather_daily.station_id', (SELECT list(station_id) FROM weather_daily), (FROM station)),
        ('station_distances.station_id', (SELECT list(station_id) FROM station_distances), (FROM station)),
        ('plots.municipality_id', (SELECT list(municipality_id) FROM plots), (FROM municipality)),
        (
            'station_distances.municipality_id',
            (SELECT list(municipality_id) FROM station_distances),
            (FROM municipality)
        ),
        ('forecasts.municipality_id', (SELECT list(municipality_id) FROM forecasts), (FROM municipality)),
        ('predictions.municipality_id', (SELECT list(municipality_id) FROM predictions), (FROM municipality)),
        ('captures.plot_id', (SELECT list(plot_id) FROM captures), (SELECT list(plot_id) FROM plots))
), orphans AS (
    SELECT link, count(id) AS orphan_rows, count(DISTINCT id) AS orphan_ids
    FROM (SELECT link, unnest(ids) AS id FROM links)
    ANTI JOIN (SELECT link, unnest(listed) AS id FROM links) USING (link, id)
    GROUP BY link
)
SELECT link, coalesce(len(ids), 0) AS total_rows, total_rows - coalesce(list_count(ids), 0) AS null_rows,
    coalesce(orphan_rows, 0) AS orphan_rows, coalesce(orphan_ids, 0) AS orphan_ids
FROM links LEFT JOIN orphans USING (link)
