-- Each pending delete with the capture that it names.
SELECT edit_id, d.capture_id, plot_id, capture_date, moths,
    CASE
        WHEN c.capture_id IS NULL THEN 'not_found'
        WHEN edit_id = min(edit_id) OVER (PARTITION BY d.capture_id) THEN 'deletes'
        ELSE 'repeated'
    END AS outcome
FROM (SELECT DISTINCT edit_id, capture_id FROM capture_edits WHERE edit_kind = 'delete') AS d
LEFT JOIN captures AS c ON c.capture_id = d.capture_id
