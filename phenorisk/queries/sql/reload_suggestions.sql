-- Runs of missing, faulty or revised days that no reload request covers.
WITH findings AS (
    SELECT station_id, date_from + unnest(range(missing_days))::INTEGER AS obs_date, 'missing' AS finding
    FROM $weather_gaps
    UNION
    SELECT station_id, obs_date, 'faulty' FROM $weather_faults
    UNION
    SELECT station_id, obs_date, 'revised' FROM $weather_reconciliation WHERE status = 'differs'
), runs AS (
    SELECT *, obs_date - dense_rank() OVER (PARTITION BY station_id ORDER BY obs_date)::INTEGER AS run
    FROM findings AS f
    WHERE obs_date >= DATE '2005-01-01' AND NOT EXISTS (
        FROM weather_repairs AS r
        WHERE repair_kind = 'reload' AND r.station_id = f.station_id AND obs_date BETWEEN date_from AND date_to
    )
)
SELECT station_id, min(obs_date) AS date_from, max(obs_date) AS date_to,
    count(*) FILTER (finding = 'missing') AS missing_days,
    count(*) FILTER (finding = 'faulty') AS faulty_days,
    count(*) FILTER (finding = 'revised') AS revised_days
FROM runs
GROUP BY station_id, run
