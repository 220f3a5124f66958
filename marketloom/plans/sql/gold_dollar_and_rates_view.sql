-- uses: dollar_and_rates
SELECT * FROM dollar_and_rates
