-- Errors per engine.
-- uses: prediction_errors
SELECT dataset, unit_number, count(*) AS windows, avg(e) AS mean_error, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       avg(if(abs(e) < 1, e * e / 2, abs(e) - 0.5)) AS loss, max(cycle) AS final_cycle,
       last(predicted_rul ORDER BY cycle, row_no) AS final_predicted,
       last(actual_rul ORDER BY cycle, row_no) AS final_actual
FROM prediction_errors GROUP BY dataset, unit_number
