-- Every day of every usable forecast issue.
WITH days AS (
    SELECT payload_id, generate_subscripts(days, 1)::INTEGER AS day_no, fetched_at, municipality_id,
        unnest(dates) AS forecast_date, unnest(days) AS day
    FROM $forecast_replies
    WHERE reason IS NULL
), numbers AS (
    SELECT * EXCLUDE (day),
        [
            list_avg([try_cast(text AS DOUBLE) FOR text IN texts IF isfinite(try_cast(text AS DOUBLE))])
            FOR texts IN [
                [day ->> '$$.temperatura.maxima'],
                [day ->> '$$.temperatura.minima'],
                day ->> '$$.temperatura.dato[*].value',
                [day ->> '$$.humedadRelativa.maxima'],
                [day ->> '$$.humedadRelativa.minima'],
                day ->> '$$.humedadRelativa.dato[*].value',
                day ->> '$$.probPrecipitacion[*].value',
                day ->> '$$.viento[*].velocidad'
            ]
        ] AS n
    FROM days
)
SELECT * EXCLUDE (n),
    n[1] AS temp_max, coalesce(n[3], (n[1] + n[2]) / 2) AS temp_mean, n[2] AS temp_min,
    n[4] AS rh_max, coalesce(n[6], (n[4] + n[5]) / 2) AS rh_mean, n[5] AS rh_min,
    coalesce(round_even(round(n[7] * 100, 8), 0) / 100, 0) AS rain_chance,
    round_even(round(n[8] * 100, 8), 0) / 100 AS wind_mean
FROM numbers
