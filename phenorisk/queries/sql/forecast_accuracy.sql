-- Errors of all forecast days against the weather measured at the municipality's station.
WITH errors AS (
    SELECT (forecast_date - fetched_at::DATE)::INTEGER AS lead_days,
        f.temp_min - w.temp_min AS temp_min, f.temp_max - w.temp_max AS temp_max,
        f.temp_mean - w.temp_mean AS temp_mean,
        f.rh_mean - w.rh_mean AS rh_mean, f.wind_mean - w.wind_mean AS wind_mean
    FROM $forecast_issue_days AS f
    JOIN municipalities AS m USING (municipality_id)
    JOIN $station_days AS w ON w.station_id = m.station_id AND obs_date = forecast_date
)
SELECT lead_days, measure, count(*) AS pairs, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors UNPIVOT (miss FOR measure IN (temp_min, temp_max, temp_mean, rh_mean, wind_mean))
GROUP BY ALL
