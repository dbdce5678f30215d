-- Captures of listed plots from 2005 through the run date, numbered newest first.
SELECT capture_id, plot_id, capture_date, moths, municipality_id,
    row_number() OVER (PARTITION BY plot_id ORDER BY capture_date DESC, capture_id DESC) AS recency
FROM captures JOIN plots USING (plot_id)
WHERE capture_date BETWEEN DATE '2005-01-01' AND DATE '2025-07-21'
