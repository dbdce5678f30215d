-- The stored captures, then the accepted entries under the following ids.
SELECT *, NULL::BIGINT AS edit_id FROM captures
UNION ALL
SELECT (SELECT coalesce(max(capture_id), 0) FROM captures) + row_number() OVER (ORDER BY edit_id),
    plot_id, capture_date, moths, edit_id
FROM $capture_entry_validation
WHERE status = 'ok'
