-- uses: regime_sweep
SELECT * EXCLUDE (threshold) FROM regime_sweep WHERE threshold = 2
