-- Every valid version's errors on the latest windows.
-- uses: clean_readings, valid_models
WITH aged AS (
    SELECT dataset, unit_nr, channels,
           row_number() OVER (PARTITION BY dataset, unit_nr ORDER BY time_in_cycles DESC) AS age
    FROM clean_readings WHERE split = 'test'
), slots AS (
    SELECT dataset, unit_nr, file_path, unnest(weights) AS line, least(n, unnest(range(context_length, 0, -1))) AS age
    FROM (SELECT dataset, unit_nr, count(*) AS n FROM aged GROUP BY ALL) JOIN valid_models USING (dataset)
), scaled AS (
    SELECT dataset, unit_nr, file_path, is_current, bias, line, channels,
           [list_sum([((channels[i] - op_mean[i]) / op_std[i] - center[i]) ** 2 FOR i IN [1, 2, 3]])
            FOR center IN regime_centers] AS distances,
           list_position(distances, list_min(distances)) AS regime,
           op_mean || sensor_means[regime] AS shifts, op_std || sensor_stds[regime] AS scales
    FROM slots JOIN aged USING (dataset, unit_nr, age) JOIN valid_models USING (dataset, file_path)
), errors AS (
    SELECT dataset, file_path, is_current,
           greatest(0, bias + sum(list_sum([line[i] * (channels[i] - shifts[i]) / scales[i] FOR i IN range(1, 25)])))
               - least(rul, 125) AS e
    FROM scaled JOIN rul_sidecar USING (dataset, unit_nr) WHERE rul IS NOT NULL
    GROUP BY dataset, file_path, is_current, bias, unit_nr, rul
)
SELECT file_path, dataset, count(*) AS engines, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       sum(exp(if(e < 0, -e / 13, e / 10)) - 1) AS score, is_current,
       row_number() OVER (PARTITION BY dataset ORDER BY round(mae, 6), file_path DESC)::INTEGER AS mae_rank
FROM errors GROUP BY file_path, dataset, is_current
