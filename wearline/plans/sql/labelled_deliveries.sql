-- One labelled reading per delivered engine and cycle.
-- uses: parse_telemetry_text, parse_rul_sidecars
SELECT *, CASE WHEN rul > 125 THEN 125 ELSE rul END AS rul_capped
FROM (
    SELECT drop_id, dataset, source, unit_nr, time_in_cycles, channels,
           max(time_in_cycles) OVER (PARTITION BY drop_id, dataset, source, unit_nr) - time_in_cycles
               + if(source = 'train', 0, sidecar.rul) AS rul
    FROM parse_telemetry_text AS line LEFT JOIN parse_rul_sidecars AS sidecar USING (drop_id, dataset, unit_nr)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY drop_id, dataset, source, unit_nr,
    time_in_cycles ORDER BY line.line_no DESC) = 1
)
