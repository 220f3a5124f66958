-- uses: entries
SELECT symbol, asset_id, name, category, data_source, false AS inserted FROM assets
UNION ALL
SELECT symbol,
    (SELECT greatest(max(asset_id), 0) FROM assets) + entry_id - (SELECT min(entry_id) FROM watchlist) + 1,
    left(name, 100), left(category, 50), left(data_source, 50), true
FROM entries WHERE length(symbol) BETWEEN 1 AND 20 AND symbol NOT IN (SELECT symbol FROM assets)
