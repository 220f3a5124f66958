-- uses: desk.panels, macro_rows
SELECT * FROM macro_rows
