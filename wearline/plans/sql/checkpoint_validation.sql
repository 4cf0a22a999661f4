-- The faulty fields of every stored model.
WITH arrays AS (
    SELECT file_path, unnest([
        {field: 'bias', lines: [[bias]], height: 1, width: 1},
        {field: 'op_mean', lines: [op_mean], height: 1, width: 3},
        {field: 'op_std', lines: [op_std], height: 1, width: 3},
        {field: 'regime_centers', lines: regime_centers, height: n_regimes, width: 3},
        {field: 'sensor_means', lines: sensor_means, height: n_regimes, width: 21},
        {field: 'sensor_stds', lines: sensor_stds, height: n_regimes, width: 21},
        {field: 'weights', lines: weights, height: context_length, width: 24}
    ], max_depth := 2)
    FROM checkpoints
), checks AS (
    SELECT file_path, field, height >= 1 AND len(lines) = height AND height = len(list_filter(lines,
               lambda line: len(line) = width AND len(list_filter(line, lambda x: isfinite(x))) = width)) AS sound
    FROM arrays
    UNION ALL SELECT file_path, 'context_length', context_length >= 1 FROM checkpoints
    UNION ALL SELECT file_path, 'n_regimes', n_regimes >= 1 FROM checkpoints
)
SELECT file_path, dataset, bool_and(sound IS TRUE) AS valid,
       coalesce(list(field ORDER BY field) FILTER (sound IS NOT TRUE), []) AS faulty_fields
FROM checks JOIN checkpoints USING (file_path)
GROUP BY file_path, dataset
