-- Each listed station with the municipalities that use it.
SELECT station_id, place, s.altitude_m, count(municipality_id) AS municipalities,
    count(*) FILTER (municipality_id IN (SELECT municipality_id FROM plots JOIN captures USING (plot_id)))
        AS monitored_municipalities
FROM stations AS s LEFT JOIN municipalities USING (station_id)
GROUP BY station_id, place, s.altitude_m
