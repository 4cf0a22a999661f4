-- Exact error quantiles per ten cycles of predicted life.
-- uses: prediction_errors
SELECT dataset, 10 * floor(predicted_rul / 10) AS predicted_from, count(*) AS windows,
       quantile_cont(e, 0.05) AS error_p05, quantile_cont(e, 0.5) AS error_p50, quantile_cont(e, 0.95) AS error_p95
FROM prediction_errors GROUP BY ALL
