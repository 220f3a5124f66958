-- uses: margins
SELECT * FROM margins
