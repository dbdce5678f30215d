-- Size and timing of each flight.
SELECT municipality_id, year, generation, sum(entries)::BIGINT AS entries, sum(moths)::BIGINT AS total_moths,
    min(capture_date) FILTER (moths > 0) AS first_catch,
    first(capture_date ORDER BY moths DESC, capture_date) FILTER (total > 0) AS peak_date,
    min(capture_date) FILTER (total > 0 AND 2 * caught >= total) AS half_date,
    min(dd_cum) FILTER (total > 0 AND 2 * caught >= total) AS half_dd_cum
FROM $flight_days
GROUP BY ALL
