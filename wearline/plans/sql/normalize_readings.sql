-- The 24 model inputs of every reading.
-- uses: clean_readings, current_models, assign_regimes
SELECT dataset, split, unit_nr, time_in_cycles, operating_regime,
       [(channels[i] - shifts[i]) / scales[i] FOR i IN range(1, 25)] AS features
FROM (
    SELECT dataset, split, unit_nr, time_in_cycles, operating_regime, channels,
           op_mean || sensor_means[operating_regime + 1] AS shifts,
           op_std || sensor_stds[operating_regime + 1] AS scales
    FROM clean_readings JOIN assign_regimes USING (dataset, split, unit_nr, time_in_cycles)
    JOIN current_models USING (dataset)
)
