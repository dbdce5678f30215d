-- Plots of listed municipalities in label order.
SELECT plot_id, municipality_id, municipality_name || ' -  ' || plot_name AS plot_label,
    row_number() OVER (ORDER BY plot_label NULLS FIRST, plot_id) AS list_no
FROM plots JOIN municipalities USING (municipality_id)
