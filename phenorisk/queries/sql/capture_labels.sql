-- The capped sum of three counts and the label, over each municipality's whole sequence of captures.
WITH sums AS (
    SELECT capture_id, plot_id, capture_date, moths, municipality_id,
        if(
            year(lag(capture_date, 3) OVER sequence) = year(capture_date),
            least(moths::BIGINT + lag(moths) OVER sequence + lag(moths, 2) OVER sequence, 3),
            0
        )::INTEGER AS capped_sum
    FROM captures JOIN plots USING (plot_id)
    WHERE municipality_id IS NOT NULL
    WINDOW sequence AS (PARTITION BY municipality_id ORDER BY capture_date, plot_id, capture_id)
)
SELECT *, (count(*) OVER ahead = 4 AND bool_or(capped_sum = 3) OVER ahead)::INTEGER AS label
FROM sums
WINDOW ahead AS (
    PARTITION BY municipality_id ORDER BY capture_date, plot_id, capture_id ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
)
