-- uses: current.core_values, collected.panels
SELECT * EXCLUDE (desk_id) FROM panels
