-- Errors by lookback and learning rate.
-- uses: run_summaries
SELECT dataset, context_length, lr, count(*) AS runs, count(*) FILTER (finished) AS finished_runs,
       avg(best_val_mae) FILTER (finished) AS mean_val_mae, min(best_val_mae) FILTER (finished) AS min_val_mae,
       avg(test_mae) FILTER (finished) AS mean_test_mae
FROM run_summaries WHERE context_length IS NOT NULL AND lr IS NOT NULL
GROUP BY dataset, context_length, lr
