-- The stored weather after all repairs: the last effective request that covers a day decides it.
WITH fetched AS MATERIALIZED (
    SELECT * EXCLUDE (fetched_at) FROM $weather_ingest
), effective AS MATERIALIZED (
    SELECT * FROM weather_repairs AS r
    WHERE repair_kind = 'delete' OR repair_kind = 'reload' AND EXISTS (
        FROM fetched AS f WHERE f.station_id = r.station_id AND obs_date BETWEEN date_from AND date_to
    )
)
SELECT *, false AS loaded FROM weather_daily AS w
WHERE NOT EXISTS (FROM effective AS r WHERE r.station_id = w.station_id AND obs_date BETWEEN date_from AND date_to)
UNION ALL
SELECT f.*, true
FROM fetched AS f
JOIN effective AS r ON r.station_id = f.station_id AND obs_date BETWEEN date_from AND date_to
QUALIFY row_number() OVER (PARTITION BY f.station_id, obs_date ORDER BY requested_at DESC, repair_id DESC) = 1
    AND repair_kind = 'reload'
