-- The nearest stored center of every reading.
-- uses: clean_readings, current_models
SELECT dataset, split, unit_nr, time_in_cycles,
       list_position(distances, list_min(distances)) - 1 AS operating_regime, list_min(distances) AS squared_distance
FROM (
    SELECT dataset, split, unit_nr, time_in_cycles,
           [list_sum([((channels[i] - op_mean[i]) / op_std[i] - center[i]) ** 2 FOR i IN [1, 2, 3]])
            FOR center IN regime_centers] AS distances
    FROM clean_readings JOIN current_models USING (dataset)
)
