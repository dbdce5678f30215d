-- The generation count in which heat restarts every 600 degree-days.
WITH cycles AS (
    SELECT station_id, obs_date, year, dd, round(dd_cum * 10)::BIGINT AS tenths, tenths // 6000 + 1 AS cycle
    FROM $season_phenology
)
SELECT station_id, obs_date, cycle::INTEGER AS generation, (tenths % 6000) / 10 AS dd_cum,
    sum((dd > 0)::INTEGER) OVER (PARTITION BY station_id, year, cycle ORDER BY obs_date)::INTEGER AS dev_days
FROM cycles
