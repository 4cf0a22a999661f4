-- The floored prediction from each engine's latest window.
-- uses: latest_padded_windows, current_models
SELECT dataset, unit_nr, cycles[-1] AS latest_cycle, operating_regime, context_length,
       greatest(0, bias + list_dot_product(flatten(weights), flatten(window_values))) AS predicted_rul
FROM latest_padded_windows JOIN current_models USING (dataset)
