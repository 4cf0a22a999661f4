-- Remaining life of every reading.
-- uses: clean_readings
SELECT *, CASE WHEN rul > 125 THEN 125 ELSE rul END AS rul_capped
FROM (
    SELECT dataset, split, unit_nr, time_in_cycles,
           max(time_in_cycles) OVER (PARTITION BY dataset, split, unit_nr) - time_in_cycles
               + CASE split WHEN 'train' THEN 0 WHEN 'test' THEN sidecar.rul END AS rul
    FROM clean_readings LEFT JOIN rul_sidecar AS sidecar USING (dataset, unit_nr)
)
