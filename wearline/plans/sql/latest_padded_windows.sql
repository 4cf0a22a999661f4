-- The latest window of each engine in service, filled up with its first reading.
-- uses: normalize_readings, current_models
SELECT dataset, unit_nr, greatest(context_length - n, 0)::INTEGER AS padded_rows, operating_regime,
       list_select(all_cycles, picked) AS cycles, list_select(all_features, picked) AS window_values
FROM (
    SELECT *, [greatest(i, 1) FOR i IN range(n - context_length + 1, n + 1)] AS picked
    FROM (SELECT dataset, unit_nr, count(*) AS n, arg_max(operating_regime, time_in_cycles) AS operating_regime,
                 list(time_in_cycles ORDER BY time_in_cycles) AS all_cycles,
                 list(features ORDER BY time_in_cycles) AS all_features
          FROM normalize_readings WHERE split = 'test' GROUP BY dataset, unit_nr)
    JOIN current_models USING (dataset)
)
