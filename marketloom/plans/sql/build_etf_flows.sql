-- uses: desk.panels, fund_rows
SELECT * FROM fund_rows
