-- Each plot's 20 latest captures.
SELECT *, row_number() OVER (PARTITION BY plot_id ORDER BY capture_date DESC, capture_id DESC)::INTEGER AS recency
FROM captures
QUALIFY recency <= 20
