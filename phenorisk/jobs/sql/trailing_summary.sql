-- The last 22 calendar days of each monitored municipality, in whole units of 1e-10 so that halves round exactly.
WITH recent AS (
    SELECT station_id, obs_date,
        (COLUMNS(['temp_mean', 'rain', 'rh_mean', 'wind_mean'])::VARCHAR::DECIMAL(26, 10) * 10000000000)::HUGEINT
    FROM $station_days
    QUALIFY max(obs_date) OVER (PARTITION BY station_id) - obs_date < 22
), fractions AS (
    SELECT station_id, max(obs_date) AS obs_date, count(*)::INTEGER AS days,
        [
            [sum(temp_mean - 100000000000), 1],
            [sum(rain), 1],
            [sum(temp_mean), count(temp_mean)],
            [sum(rh_mean), count(rh_mean)],
            [sum(wind_mean), count(wind_mean)]
        ] AS parts
    FROM recent
    GROUP BY station_id
), rounded AS (
    SELECT *,
        [(sign(p[1]) * ((abs(p[1]) + p[2] * 50000000) // (greatest(p[2], 1) * 100000000)))::DOUBLE FOR p IN parts] AS n
    FROM fractions
)
SELECT municipality_id, obs_date, days,
    n[1] / 100 AS heat_sum, n[2] / 100 AS rain, n[3] / 100 AS temp_mean, n[4] / 100 AS rh_mean, n[5] / 100 AS wind_mean
FROM municipalities JOIN rounded USING (station_id)
WHERE municipality_id IN (SELECT municipality_id FROM plots JOIN captures USING (plot_id))
