-- One row per run and epoch.
WITH entries AS (
    SELECT dataset, run_id, step::BIGINT + 1 AS epoch, entry_name AS name,
           if(isfinite(entry_value), entry_value, NULL) AS value
    FROM run_log WHERE step IS NOT NULL AND entry_name IN ('train_loss', 'val_loss', 'val_mae', 'val_rmse',
    'learning_rate')
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY dataset, run_id, step, entry_name)
), epochs AS (
    SELECT dataset, run_id, epoch, max(value) FILTER (name = 'train_loss') AS train_loss,
           max(value) FILTER (name = 'val_loss') AS val_loss, max(value) FILTER (name = 'val_mae') AS val_mae,
           max(value) FILTER (name = 'val_rmse') AS val_rmse,
           max(value) FILTER (name = 'learning_rate') AS learning_rate
    FROM entries GROUP BY dataset, run_id, epoch
)
SELECT *, min(val_mae) OVER run AS best_val_mae,
       (val_mae < coalesce(min(val_mae) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       'inf'::DOUBLE)) IS TRUE
           AS improved
FROM epochs WINDOW run AS (PARTITION BY dataset, run_id ORDER BY epoch)
