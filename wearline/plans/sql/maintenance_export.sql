-- Predictions beside open orders.
-- uses: fleet_risk_report, current_models
SELECT dataset, unit_nr AS engine_id, latest_cycle, predicted_rul, risk_band, run_tag,
       count(id) AS open_orders, max(id) AS latest_open_order
FROM fleet_risk_report JOIN current_models USING (dataset)
LEFT JOIN work_orders ON work_orders.engine_id = unit_nr AND status = 'OPEN'
GROUP BY dataset, unit_nr, latest_cycle, predicted_rul, risk_band, run_tag
