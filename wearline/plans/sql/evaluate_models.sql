-- Errors of the current models on all labelled test windows.
-- uses: batch_inference, current_models
SELECT dataset, run_tag, count(*) AS samples, count(DISTINCT unit_number) AS engines, avg(abs(e)) AS mae,
       sqrt(avg(e * e)) AS rmse, avg(if(abs(e) < 1, e * e / 2, abs(e) - 0.5)) AS loss
FROM (SELECT *, predicted_rul - actual_rul AS e FROM batch_inference WHERE actual_rul IS NOT NULL)
JOIN current_models USING (dataset)
GROUP BY dataset, run_tag
