-- uses: desk.panels, finite_panels
SELECT desk_id, column_name, count(*) AS panel_rows, min(panel_date) AS panel_start, max(panel_date) AS panel_end,
    count(cell) AS present_rows,
    min(panel_date) FILTER (cell IS NOT NULL) AS first_date, max(panel_date) FILTER (cell IS NOT NULL) AS last_date,
    min(cell) AS min_value, max(cell) AS max_value, avg(cell) FILTER (year(panel_date) = 2000) AS base_mean
FROM finite_panels UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (desk_id, panel_date))))
GROUP BY 1, 2
