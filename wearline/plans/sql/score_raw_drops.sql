-- Errors of the current models on the delivered test engines.
-- uses: labelled_deliveries, current_models
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY drop_id, dataset, unit_nr ORDER BY time_in_cycles) AS place
    FROM labelled_deliveries WHERE source = 'test'
), scaled AS (
    SELECT drop_id, dataset, unit_nr, place, channels,
           [list_sum([((channels[i] - op_mean[i]) / op_std[i] - center[i]) ** 2 FOR i IN [1, 2, 3]])
            FOR center IN regime_centers] AS distances,
           list_position(distances, list_min(distances)) AS regime,
           op_mean || sensor_means[regime] AS shifts, op_std || sensor_stds[regime] AS scales
    FROM placed JOIN current_models USING (dataset)
), sums AS (
    SELECT drop_id, dataset, unit_nr, reading.place + age AS place,
           bias + sum(list_dot_product(features, line)) AS predicted
    FROM (SELECT *, [(channels[i] - shifts[i]) / scales[i] FOR i IN range(1, 25)] AS features FROM scaled) AS reading
    JOIN (SELECT dataset, context_length, bias, unnest(weights) AS line,
    unnest(range(context_length - 1, -1, -1)) AS age
          FROM current_models) USING (dataset)
    GROUP BY drop_id, dataset, unit_nr, reading.place + age, bias, context_length HAVING count(*) = context_length
), errors AS (
    SELECT drop_id, dataset, predicted - rul_capped AS e, exp(if(e < 0, -e / 13, e / 10)) - 1 AS penalty,
           place = max(place) OVER (PARTITION BY drop_id, dataset, unit_nr) AS is_final
    FROM placed JOIN sums USING (drop_id, dataset, unit_nr, place) WHERE rul_capped IS NOT NULL
)
SELECT drop_id, dataset, count(*) AS windows, count(*) FILTER (is_final) AS engines,
       avg(abs(e)) AS window_mae, sqrt(avg(e * e)) AS window_rmse, sum(penalty) AS window_score,
       avg(abs(e)) FILTER (is_final) AS final_mae, sqrt(avg(e * e) FILTER (is_final)) AS final_rmse,
       sum(penalty) FILTER (is_final) AS final_score
FROM errors GROUP BY drop_id, dataset
