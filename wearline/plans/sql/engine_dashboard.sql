-- Everything that triage knows about each scored engine.
-- uses: fleet_risk_report, fleet_triage, triage_manual_matches, proposed_work_orders, clean_readings
SELECT dataset, unit_nr, latest_cycle, operating_regime, channels[4:] AS latest_sensors, report.predicted_rul,
       risk_band, gauge_percent, decision, if(anomaly, coalesce(matches, []), NULL) AS manuals,
       proposal.priority, description AS proposed_order,
       CASE WHEN failure_mode_id ILIKE '%hpc%' THEN coalesce(
           (SELECT if(quantity >= coalesce(min_stock, 10), 'ADEQUATE', 'LOW')
            FROM spare_stock WHERE part_id = 'HPC-BLADE-001'), 'NOT_FOUND') END AS blade_stock,
       fleet_engines, fleet_high_risk, fleet_mean_rul
FROM fleet_risk_report AS report
JOIN fleet_triage USING (dataset, unit_nr)
JOIN (SELECT dataset, unit_nr, time_in_cycles AS latest_cycle, channels FROM clean_readings WHERE split = 'test')
    USING (dataset, unit_nr, latest_cycle)
LEFT JOIN (SELECT * RENAME (engine_id AS unit_nr) FROM proposed_work_orders) AS proposal USING (dataset, unit_nr)
LEFT JOIN (SELECT dataset, unit_nr,
                  list(struct_pack(match_rank, id, title, relevance_score) ORDER BY match_rank) AS matches
           FROM triage_manual_matches GROUP BY ALL) USING (dataset, unit_nr)
