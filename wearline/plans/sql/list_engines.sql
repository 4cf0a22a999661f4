-- Every engine with the extent of its clean history.
-- uses: clean_readings
SELECT dataset, split, unit_nr,
       row_number() OVER (PARTITION BY dataset, split ORDER BY unit_nr) AS list_position,
       count(time_in_cycles) AS readings, min(time_in_cycles) AS first_cycle, max(time_in_cycles) AS latest_cycle,
       latest_cycle - first_cycle + 1 - readings AS missing_cycles
FROM (SELECT DISTINCT dataset, split, unit_nr FROM telemetry WHERE unit_nr IS NOT NULL)
LEFT JOIN clean_readings USING (dataset, split, unit_nr)
GROUP BY dataset, split, unit_nr
