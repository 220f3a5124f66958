SELECT desk_id, panel_date,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (desk_id, panel_date))) THEN COLUMNS(* EXCLUDE (desk_id, panel_date)) END
FROM panels
