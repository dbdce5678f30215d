-- Each submitted count once, parsed, with its status.
WITH formats(date_origin, shape) AS (
    VALUES
        ('CSV', '\d\d?/\d\d?/\d{4}'),
        ('CSVL', '\d{8}'),
        ('BD', '\d{4}-\d\d?-\d\d?'),
        ('API', '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?')
), parsed AS (
    SELECT DISTINCT edit_id, plot_id,
        CASE WHEN regexp_full_match(date_text, coalesce(shape, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?'))
            THEN try_strptime(date_text, ['%d/%m/%Y', '%Y%m%d', '%Y-%m-%d', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S'])
        END::DATE AS capture_date,
        CASE WHEN regexp_full_match(moths_text, ' *[+-]?\d+ *') THEN try_cast(moths_text AS INTEGER) END AS moths
    FROM capture_edits LEFT JOIN formats USING (date_origin)
    WHERE edit_kind = 'add'
)
SELECT *,
    CASE
        WHEN NOT EXISTS (FROM plots WHERE plots.plot_id = parsed.plot_id) THEN 'unknown_plot'
        WHEN capture_date IS NULL THEN 'bad_date'
        WHEN moths IS NULL THEN 'bad_count'
        ELSE 'ok'
    END AS status
FROM parsed
