-- The complete rows of the prediction files with their error.
SELECT *, predicted_rul - actual_rul AS e
FROM predictions
WHERE unit_number IS NOT NULL AND cycle IS NOT NULL AND isfinite(predicted_rul) AND isfinite(actual_rul)
