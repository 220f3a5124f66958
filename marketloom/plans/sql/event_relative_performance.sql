-- uses: event_excesses
SELECT * EXCLUDE (is_crisis) FROM event_excesses WHERE is_crisis
