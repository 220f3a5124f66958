SELECT 0 AS desk_id, * FROM house_panel
