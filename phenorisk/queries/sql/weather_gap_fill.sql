-- Missing station days estimated from the three nearest complete stations within 50 km.
WITH days AS MATERIALIZED (
    SELECT * FROM $station_days JOIN stations USING (station_id)
    WHERE obs_date >= DATE '2005-01-01' AND lat IS NOT NULL AND lon IS NOT NULL
), calendar AS (
    SELECT station_id, lat, lon, min(obs_date) + unnest(range(max(obs_date) - min(obs_date)))::INTEGER AS obs_date
    FROM days
    GROUP BY station_id, lat, lon
), missing AS (
    SELECT * FROM calendar ANTI JOIN days USING (station_id, obs_date)
), offers AS (
    SELECT m.station_id, obs_date, temp_max, temp_mean, temp_min,
        round(2 * 6371 * asin(sqrt(least(
            sin(radians(d.lat - m.lat) / 2) ** 2
                + cos(radians(m.lat)) * cos(radians(d.lat)) * sin(radians(d.lon - m.lon) / 2) ** 2,
            1
        ))), 6) AS km
    FROM missing AS m JOIN days AS d USING (obs_date)
    WHERE temp_max + temp_mean + temp_min IS NOT NULL AND km <= 50
    QUALIFY row_number() OVER (PARTITION BY m.station_id, obs_date ORDER BY km, d.station_id) <= 3
)
SELECT station_id, obs_date, count(km)::INTEGER AS sources,
    coalesce(avg(COLUMNS('^temp_')) FILTER (km = 0), sum(COLUMNS('^temp_') / nullif(km, 0)) / sum(1 / nullif(km, 0)))
FROM missing LEFT JOIN offers USING (station_id, obs_date)
GROUP BY station_id, obs_date
