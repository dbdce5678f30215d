-- The faults that each stored day shows, and in how many of its rows.
WITH versions AS (
    SELECT station_id, obs_date, count(*) AS versions FROM (SELECT DISTINCT * FROM weather_daily) GROUP BY ALL
), findings AS (
    SELECT station_id, obs_date,
        unnest([
            CASE WHEN temp_max IS NULL OR temp_min IS NULL THEN 'temp_missing' END,
            CASE WHEN temp_min > temp_max THEN 'temp_swapped' END,
            CASE WHEN temp_min = temp_max THEN 'temp_flat' END,
            CASE WHEN abs(temp_max) > 60 OR abs(temp_mean) > 60 OR abs(temp_min) > 60 THEN 'temp_range' END,
            CASE WHEN rh_max NOT BETWEEN 0 AND 100 OR rh_mean NOT BETWEEN 0 AND 100 OR rh_min NOT BETWEEN 0 AND 100
                THEN 'rh_range' END,
            CASE WHEN rain < 0 OR radiation < 0 OR wind_max < 0 OR wind_mean < 0 THEN 'negative' END,
            CASE WHEN wind_mean > wind_max THEN 'wind_order' END,
            CASE WHEN versions > 1 THEN 'conflict' END
        ]) AS fault
    FROM weather_daily JOIN versions USING (station_id, obs_date)
)
SELECT station_id, obs_date, fault, count(*) AS faulty_rows FROM findings WHERE fault IS NOT NULL GROUP BY ALL
