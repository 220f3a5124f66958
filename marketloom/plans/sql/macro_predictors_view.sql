-- uses: predictors
SELECT * FROM predictors
