-- Parameters, best epoch and test errors of each run.
-- uses: learning_curves
SELECT *, best_val_mae IS NOT NULL AND test_mae IS NOT NULL AS finished
FROM (
    SELECT dataset, run_id, max(entry_value) FILTER (entry_name = 'context_length') AS context_length,
           max(entry_value) FILTER (entry_name = 'lr') AS lr,
           max(entry_value) FILTER (entry_name = 'test_mae') AS test_mae,
           max(entry_value) FILTER (entry_name = 'test_rmse') AS test_rmse
    FROM (SELECT * FROM run_log QUALIFY entry_id = max(entry_id) OVER (PARTITION BY dataset, run_id, entry_name))
    WHERE isfinite(entry_value) GROUP BY dataset, run_id
)
LEFT JOIN (SELECT dataset, run_id, first(epoch ORDER BY val_mae, epoch) AS best_epoch, min(val_mae) AS best_val_mae
           FROM learning_curves WHERE val_mae IS NOT NULL GROUP BY dataset, run_id) USING (dataset, run_id)
