-- uses: event_moves
SELECT asset_id, row_number() OVER (PARTITION BY asset_id ORDER BY gain_pct DESC, event_id)::INT AS place,
    event_id, event_name, first_close, last_close, gain_pct
FROM event_moves WHERE is_crisis
QUALIFY place <= 5
