-- Exact means per fetch, day and measurement. Whole units of 1e-11 make the rounding to even a matter of integers.
WITH totals AS (
    SELECT station_id, fetched_at, obs_date, parameter, statistic,
        count(*) AS readings,
        count(reading) AS valid_readings,
        sum((reading::VARCHAR::DECIMAL(26, 10) * 10000000000)::HUGEINT * if(parameter = 'VV', 36, 10)) AS total,
        nullif(count(reading), 0)::HUGEINT * 1000000000 AS hundredth
    FROM $station_readings
    WHERE obs_date IS NOT NULL AND parameter IS NOT NULL AND statistic IS NOT NULL
    GROUP BY ALL
), divided AS (
    SELECT *, abs(total) // hundredth AS whole, 2 * (abs(total) % hundredth) AS twice_rest FROM totals
)
SELECT station_id, fetched_at, obs_date, parameter, statistic, readings, valid_readings,
    (sign(total) * (whole + (twice_rest > hundredth OR twice_rest = hundredth AND whole % 2 = 1)::INTEGER))::DOUBLE
        / 100 AS mean_value
FROM divided
