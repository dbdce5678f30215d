-- Each station payload once, with the reason why it is unusable or else its array of readings.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN json_extract(body, '/datos') END AS readings
    FROM weather_payloads
)
SELECT *,
    CASE
        WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty'
        WHEN NOT json_valid(body) THEN 'malformed'
        WHEN coalesce(json_array_length(readings), 0) = 0 THEN 'no_data'
    END AS reason
FROM parsed
