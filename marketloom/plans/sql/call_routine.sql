-- uses: regime_sweep
SELECT * FROM regime_sweep
