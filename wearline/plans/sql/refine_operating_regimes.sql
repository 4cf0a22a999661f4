-- Ten Lloyd iterations from the deployed centers.
-- uses: clean_readings, current_models
WITH RECURSIVE points AS MATERIALIZED (
    SELECT dataset, [(channels[i] - op_mean[i]) / op_std[i] FOR i IN [1, 2, 3]] AS point, count(*) AS weight
    FROM clean_readings JOIN current_models USING (dataset) GROUP BY ALL
), deployed AS (
    SELECT dataset, unnest(range(n_regimes))::INTEGER AS regime_id, unnest(regime_centers) AS origin FROM current_models
), steps(iteration, dataset, regime_id, center, readings) AS (
    SELECT 0, dataset, regime_id, origin, 0::BIGINT FROM deployed
    UNION ALL
    SELECT iteration + 1, dataset, regime_id,
           if(sum(given) = 0, center, [sum(given * point[1]) / sum(given), sum(given * point[2]) / sum(given),
                                       sum(given * point[3]) / sum(given)]),
           sum(given)::BIGINT
    FROM (SELECT iteration, dataset, regime_id, center, point, if(row_number() OVER nearest = 1, weight, 0) AS given
          FROM steps JOIN points USING (dataset) WHERE iteration < 10
          WINDOW nearest AS (PARTITION BY dataset, point ORDER BY list_distance(point, center), regime_id))
    GROUP BY iteration, dataset, regime_id, center
)
SELECT dataset, regime_id, center, readings, list_distance(center, origin) AS moved
FROM steps JOIN deployed USING (dataset, regime_id) WHERE iteration = 10
