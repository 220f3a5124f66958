-- uses: alike_pairs
SELECT * FROM alike_pairs
