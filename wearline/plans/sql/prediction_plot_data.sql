-- Point density and captions for predicted against actual life.
-- uses: prediction_errors
SELECT dataset, 5 * floor(actual_rul / 5) AS actual_from, 5 * floor(predicted_rul / 5) AS predicted_from,
       count(*) AS points, axis_max, mae, rmse
FROM prediction_errors
JOIN (SELECT dataset, max(greatest(actual_rul, predicted_rul)) AS axis_max, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
      FROM prediction_errors GROUP BY dataset) USING (dataset)
GROUP BY ALL
