-- The stored weather with every answered reload range replaced by its fetched days.
WITH batches AS (
    SELECT date_from, date_to, f.* EXCLUDE (fetched_at)
    FROM weather_repairs AS r
    JOIN $weather_ingest AS f ON f.station_id = r.station_id AND obs_date BETWEEN date_from AND date_to
    WHERE repair_kind = 'reload'
)
SELECT *, false AS loaded FROM weather_daily AS w
WHERE NOT EXISTS (FROM batches AS b WHERE b.station_id = w.station_id AND w.obs_date BETWEEN date_from AND date_to)
UNION ALL
SELECT DISTINCT * EXCLUDE (date_from, date_to), true FROM batches
