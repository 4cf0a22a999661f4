-- Errors over all windows and over each engine's final one.
-- uses: prediction_errors
SELECT dataset, count(*) AS windows, count(DISTINCT unit_number) AS engines,
       avg(abs(e)) AS window_mae, sqrt(avg(e * e)) AS window_rmse, sum(penalty) AS window_score,
       avg(abs(e)) FILTER (is_final) AS final_mae, sqrt(avg(e * e) FILTER (is_final)) AS final_rmse,
       sum(penalty) FILTER (is_final) AS final_score
FROM (SELECT *, exp(if(e < 0, -e / 13, e / 10)) - 1 AS penalty,
             row_number() OVER (PARTITION BY dataset, unit_number ORDER BY cycle DESC, row_no DESC) = 1 AS is_final
      FROM prediction_errors)
GROUP BY dataset
