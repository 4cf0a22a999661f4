-- Risk band and gauge per engine, with the key figures of its dataset.
-- uses: fleet_scoring
SELECT dataset, unit_nr, latest_cycle, operating_regime, predicted_rul,
       CASE WHEN predicted_rul < 15 THEN 'critical' WHEN predicted_rul < 30 THEN 'warning' ELSE 'healthy' END
           AS risk_band,
       least(100, 100 * predicted_rul / 125) AS gauge_percent,
       count(*) OVER fleet AS fleet_engines, count(*) FILTER (predicted_rul < 30) OVER fleet AS fleet_high_risk,
       avg(predicted_rul) OVER fleet AS fleet_mean_rul
FROM fleet_scoring WINDOW fleet AS (PARTITION BY dataset)
