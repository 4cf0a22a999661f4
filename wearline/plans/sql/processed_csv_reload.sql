-- The labelled readings, which a round trip through CSV must not change.
-- uses: clean_readings, rul_labels
SELECT dataset, split, unit_nr, time_in_cycles, channels, rul, rul_capped
FROM clean_readings JOIN rul_labels USING (dataset, split, unit_nr, time_in_cycles)
