-- Where each run stops under a patience of 5 and of 25.
-- uses: learning_curves
WITH counted AS (
    SELECT *, place - coalesce(max(place) FILTER (improved) OVER (PARTITION BY dataset, run_id ORDER BY epoch), 0)
               AS counter
    FROM (SELECT *, row_number() OVER (PARTITION BY dataset, run_id ORDER BY epoch) AS place FROM learning_curves)
), stopped AS (
    SELECT *, min(epoch) FILTER (counter = patience) OVER (PARTITION BY dataset, run_id, patience) AS stop_epoch
    FROM (SELECT *, unnest([5, 25]) AS patience FROM counted)
)
SELECT dataset, run_id, patience, stop_epoch IS NOT NULL AS stopped_early, max(epoch) AS last_epoch,
       max(epoch) FILTER (improved) AS best_epoch, min(val_mae) AS best_val_mae
FROM stopped WHERE stop_epoch IS NULL OR epoch <= stop_epoch
GROUP BY dataset, run_id, patience, stop_epoch
