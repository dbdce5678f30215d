-- Every reading of every usable station reply.
WITH usable AS (
    SELECT *, json_extract(readings, '$$[*]') AS records FROM $station_replies WHERE reason IS NULL
), records AS (
    SELECT payload_id, station_id, fetched_at, unnest(records) AS record, generate_subscripts(records, 1) AS reading_no
    FROM usable
)
SELECT payload_id, reading_no::INTEGER AS reading_no, station_id, fetched_at,
    record ->> 'parametro' AS parameter,
    record ->> 'funcion_agregacion' AS statistic,
    CASE WHEN regexp_full_match(record ->> 'fecha', '\d{4}-\d\d-\d\d')
        THEN try_cast(record ->> 'fecha' AS DATE) END AS obs_date,
    CASE WHEN regexp_full_match(record ->> 'valor', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(record ->> 'valor' AS DOUBLE))
        THEN try_cast(record ->> 'valor' AS DOUBLE) END AS reading
FROM records
