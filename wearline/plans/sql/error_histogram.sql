-- Errors in bins of five cycles.
-- uses: prediction_errors
SELECT *, windows / sum(windows) OVER fleet AS share,
       sum(windows) OVER (fleet ORDER BY error_from) / sum(windows) OVER fleet AS cumulative_share
FROM (SELECT dataset, 5 * floor(e / 5) AS error_from, count(*) AS windows FROM prediction_errors GROUP BY ALL)
WINDOW fleet AS (PARTITION BY dataset)
