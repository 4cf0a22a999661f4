-- The serving model among a dataset's versions.
-- uses: current_models
SELECT dataset, file_path, run_tag, context_length, n_regimes, val_mae, val_rmse,
       (SELECT count(*) FROM checkpoints WHERE dataset = model.dataset) AS versions,
       (SELECT count(*) FROM checkpoints WHERE dataset = model.dataset AND run_tag > model.run_tag) AS newer_invalid
FROM current_models AS model
