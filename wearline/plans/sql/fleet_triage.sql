-- One decision per engine in service.
-- uses: fleet_scoring, root_cause_hypotheses, triage_manual_matches, current_models
SELECT dataset, unit_nr, predicted_rul, predicted_rul < 30 AS anomaly,
       if(anomaly, cause.hypothesis, NULL) AS hypothesis,
       if(anomaly, coalesce(ids, []), NULL) AS manual_ids,
       CASE WHEN predicted_rul < 15 THEN 'HIGH' WHEN anomaly THEN 'MEDIUM' END AS priority,
       CASE WHEN run_tag IS NULL THEN 'Prediction failed: no_model'
            WHEN predicted_rul IS NULL THEN 'Prediction failed: no_readings'
            WHEN anomaly THEN printf(
                'Maintenance action recommended for %s engine %d. Proposed priority: %s. Predicted RUL: %.1f cycles.',
                dataset, unit_nr, priority, predicted_rul)
            ELSE printf('Engine %d (%s) is healthy. Model-predicted RUL %.1f cycles is above the 30-cycle threshold.',
                        unit_nr, dataset, predicted_rul) END AS decision,
       CASE WHEN run_tag IS NULL THEN 'no_model' WHEN predicted_rul IS NULL THEN 'no_readings' END AS error
FROM (SELECT DISTINCT dataset, unit_nr FROM telemetry WHERE split = 'test' AND unit_nr IS NOT NULL)
LEFT JOIN current_models USING (dataset)
LEFT JOIN fleet_scoring USING (dataset, unit_nr)
LEFT JOIN root_cause_hypotheses AS cause USING (dataset, unit_nr)
LEFT JOIN (SELECT dataset, unit_nr, list(id ORDER BY match_rank) AS ids FROM triage_manual_matches GROUP BY ALL)
    USING (dataset, unit_nr)
