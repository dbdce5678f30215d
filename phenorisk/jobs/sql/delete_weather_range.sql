-- The stored weather outside all ranges to delete.
SELECT * FROM weather_daily AS w
WHERE NOT EXISTS (
    FROM weather_repairs AS r
    WHERE repair_kind = 'delete' AND r.station_id = w.station_id AND obs_date BETWEEN date_from AND date_to
)
