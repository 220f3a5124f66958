-- uses: desk.panels, mining_rows
SELECT * FROM mining_rows
