-- The stored captures that no delete names.
SELECT * FROM captures ANTI JOIN (FROM capture_edits WHERE edit_kind = 'delete') USING (capture_id)
