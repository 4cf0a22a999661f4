-- The answer to each triage call.
-- uses: fleet_scoring, root_cause_hypotheses, current_models
WITH calls AS (
    SELECT DISTINCT call_id, upper(coalesce(dataset, 'FD001')) AS dataset, engine_id AS unit_nr,
           if(isfinite(rul_threshold), rul_threshold, 30) AS threshold
    FROM tool_calls WHERE tool = 'triage'
), answered AS (
    SELECT calls.*, units, hypothesis AS cause,
           CASE WHEN NOT regexp_full_match(dataset,
           'FD00[1-4]') THEN 'unsupported_dataset' WHEN run_tag IS NULL THEN 'no_model'
                WHEN predicted_rul IS NULL THEN 'engine_not_found' ELSE 'ok' END AS status,
           if(status = 'ok', predicted_rul, NULL) AS r
    FROM calls LEFT JOIN current_models USING (dataset)
    LEFT JOIN fleet_scoring USING (dataset, unit_nr) LEFT JOIN root_cause_hypotheses USING (dataset, unit_nr)
    LEFT JOIN (SELECT dataset, min(unit_nr, 10) AS units FROM fleet_scoring GROUP BY dataset) USING (dataset)
)
SELECT call_id, dataset, unit_nr AS engine_id, status,
       if(status = 'engine_not_found', coalesce(units, []), NULL) AS available_engines,
       r AS predicted_rul, r < threshold AS anomaly,
       printf('Model-predicted RUL %.1f cycles is %s the %.0f-cycle threshold.', r, if(anomaly, 'below', 'above'),
              round(threshold)) AS reason,
       CASE WHEN r < 15 THEN 'critical' WHEN anomaly THEN 'warning' WHEN NOT anomaly THEN 'healthy' END AS risk_band,
       if(anomaly, cause, NULL) AS hypothesis,
       if(anomaly, CASE WHEN r < 15 THEN 'HIGH' WHEN r < 30 THEN 'MEDIUM' ELSE 'LOW' END, NULL) AS priority
FROM answered
