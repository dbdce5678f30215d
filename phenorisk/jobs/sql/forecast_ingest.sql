-- The newest usable issue of each listed municipality, and the stored rows of all others.
WITH newest AS (
    SELECT * FROM $forecast_issue_days
    WHERE municipality_id IN (SELECT municipality_id FROM municipalities)
    QUALIFY rank() OVER (PARTITION BY municipality_id ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT *, NULL::BIGINT AS payload_id FROM forecasts ANTI JOIN newest USING (municipality_id)
UNION ALL BY NAME
SELECT * EXCLUDE (day_no, fetched_at) FROM newest
