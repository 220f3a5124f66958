-- uses: peer_prices
SELECT * FROM peer_prices
