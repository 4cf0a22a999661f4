-- The first alert of each engine against the cycle at which it was due.
-- uses: prediction_errors
SELECT dataset, unit_number, min(cycle) FILTER (predicted_rul < 30) AS alert_cycle,
       arg_min(actual_rul, cycle) FILTER (predicted_rul < 30) AS rul_at_alert,
       min(cycle) FILTER (actual_rul < 30) AS due_cycle, due_cycle - alert_cycle AS lead_cycles,
       CASE WHEN lead_cycles >= 0 THEN 'in_time' WHEN lead_cycles < 0 THEN 'late'
           WHEN due_cycle IS NOT NULL THEN 'missed'
            WHEN alert_cycle IS NOT NULL THEN 'unconfirmed' ELSE 'quiet' END AS outcome
FROM (SELECT * FROM prediction_errors QUALIFY row_no = max(row_no) OVER (PARTITION BY dataset, unit_number, cycle))
GROUP BY dataset, unit_number
