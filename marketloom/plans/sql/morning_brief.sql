-- uses: brief
SELECT * FROM brief
