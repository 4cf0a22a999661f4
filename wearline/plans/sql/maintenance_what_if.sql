-- Each engine's prediction after restoring some sensors to their early-life means.
-- uses: latest_padded_windows, normalize_readings, current_models, fleet_scoring
WITH early_life AS (
    SELECT dataset, unit_nr, list(features ORDER BY time_in_cycles)[:20] AS early
    FROM normalize_readings WHERE split = 'test' GROUP BY dataset, unit_nr
), actions(action, sensors) AS (
    VALUES ('core_temperature', [2, 3, 4, 11]), ('compressor_pressure', [7, 8, 9]), ('fuel_bypass_flow', [12, 13, 14]),
           ('speed_cooling', [15, 16, 17, 20, 21]), ('overhaul', range(1, 22))
), changed AS (
    SELECT dataset, unit_nr, action,
           [[if(list_contains(sensors, i - 3), baseline[i], line[i]) FOR i IN range(1, 25)]
            FOR line IN window_values] AS simulated
    FROM latest_padded_windows
    JOIN (SELECT *, [list_avg([line[i] FOR line IN early]) FOR i IN range(1, 25)] AS baseline FROM early_life)
    USING (dataset, unit_nr), actions
)
SELECT dataset, unit_nr, action, predicted_rul,
       greatest(0, bias + list_dot_product(flatten(weights), flatten(simulated))) AS simulated_rul,
       simulated_rul - predicted_rul AS gain, predicted_rul < 30 AND simulated_rul >= 30 AS clears_alert
FROM changed JOIN fleet_scoring USING (dataset, unit_nr) JOIN current_models USING (dataset)
