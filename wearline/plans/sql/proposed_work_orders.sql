-- A draft order for each engine below 30 cycles.
-- uses: fleet_scoring, root_cause_hypotheses
SELECT dataset, unit_nr AS engine_id, 0::BIGINT AS work_order_id, 'PROPOSED' AS status,
       if(predicted_rul < 15, 'HIGH', 'MEDIUM') AS priority,
       hypothesis || '. Evidence: ' || evidence || '.' AS failure_mode_id,
       printf('PROPOSED WORK ORDER — %s engine %d. Predicted RUL: %.1f cycles. Suspected condition: %s.',
              dataset, unit_nr, predicted_rul, failure_mode_id) AS description
FROM fleet_scoring JOIN root_cause_hypotheses USING (dataset, unit_nr)
WHERE predicted_rul < 30
