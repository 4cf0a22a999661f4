-- The linear prediction for every full test window.
-- uses: normalize_readings, current_models, rul_labels
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, unit_nr ORDER BY time_in_cycles) AS place
    FROM normalize_readings JOIN rul_labels USING (dataset, split, unit_nr, time_in_cycles) WHERE split = 'test'
), sums AS (
    SELECT dataset, unit_nr, numbered.place + age AS place,
           bias + sum(list_dot_product(features, line)) AS predicted_rul
    FROM numbered
    JOIN (SELECT dataset, context_length, bias, unnest(weights) AS line,
    unnest(range(context_length - 1, -1, -1)) AS age
          FROM current_models) USING (dataset)
    GROUP BY dataset, unit_nr, numbered.place + age, bias, context_length HAVING count(*) = context_length
)
SELECT dataset, unit_nr AS unit_number, time_in_cycles AS cycle, operating_regime, predicted_rul,
       rul_capped::DOUBLE AS actual_rul
FROM numbered JOIN sums USING (dataset, unit_nr, place)
