-- Each forecast payload once, with the reason why it is unusable or else its list of days.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN json_extract(body, '$$[0].prediccion.dia[*]') END AS days
    FROM forecast_payloads
), dated AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(day ->> 'fecha', '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?')
                THEN try_strptime(day ->> 'fecha', '%Y-%m-%dT%H:%M:%S')::DATE END
            FOR day IN days
        ] AS dates
    FROM parsed
)
SELECT *,
    CASE
        WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty'
        WHEN NOT json_valid(body) THEN 'malformed'
        WHEN coalesce(len(days), 0) = 0 THEN 'no_data'
        WHEN list_count(dates) < len(days) THEN 'bad_date'
    END AS reason
FROM dated
