-- The finished run with the lowest validation error.
-- uses: run_summaries
SELECT dataset, count(*) OVER (PARTITION BY dataset) AS finished_runs, run_id, best_epoch, best_val_mae,
       test_mae, test_rmse, context_length, lr
FROM run_summaries WHERE finished
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY best_val_mae, run_id) = 1
