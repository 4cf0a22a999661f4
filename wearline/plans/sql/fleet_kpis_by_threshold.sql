-- Bands and priorities under each alert threshold.
-- uses: fleet_scoring
SELECT dataset, threshold, count(*) AS engines, avg(r) AS mean_rul, count(*) FILTER (r < threshold) AS high_risk,
       count(*) FILTER (r < 15) AS critical, count(*) FILTER (r >= 15 AND r < threshold) AS warning,
       engines - critical - warning AS healthy,
       count(*) FILTER (r < threshold AND r < 15) AS high_orders,
       count(*) FILTER (r < threshold AND r >= 15 AND r < 30) AS medium_orders,
       high_risk - high_orders - medium_orders AS low_orders
FROM (SELECT dataset, predicted_rul AS r, unnest(range(10, 55, 5))::INTEGER AS threshold FROM fleet_scoring)
GROUP BY dataset, threshold
