-- Each station day's heat by both methods, picked from the six candidate formulas.
WITH days AS (
    SELECT station_id, obs_date, temp_max AS hi, temp_min AS lo, 10.1::DOUBLE AS l, 34.4::DOUBLE AS u,
        nullif(hi - lo, 0) AS span
    FROM $station_days
), cases AS (
    SELECT station_id, obs_date,
        CASE
            WHEN hi IS NULL OR lo IS NULL THEN 0
            WHEN least(hi, lo) > u THEN 1
            WHEN greatest(hi, lo) < l THEN 2
            ELSE 3 + (lo >= l)::INTEGER + 2 * (hi > u)::INTEGER
        END AS branch,
        [
            u - l,
            0,
            (hi + lo - 2 * l) / 2,
            coalesce((hi - l) * (hi - l) / (2 * span), hi - l),
            (hi + lo - 2 * l - (hi - u) * (hi - u) / span) / 2,
            ((hi - l) * (hi - l) - (hi - u) * (hi - u)) / (2 * span)
        ] AS formula
    FROM days
)
SELECT station_id, obs_date, branch,
    round_even(greatest(formula[branch], 0) * 10, 0) / 10 AS dd,
    round_even(greatest(formula[[1, 2, 4, 3, 6, 5][branch]], 0) * 10, 0) / 10 AS dd_triangle
FROM cases
