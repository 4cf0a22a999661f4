-- Normalized sensors by capped remaining life.
-- uses: normalized_sensors, rul_labels
SELECT dataset, sensor_no, rul_capped, count(*) AS readings, count(DISTINCT (split, unit_nr)) AS engines,
       avg(value) AS mean, stddev_pop(value) AS std
FROM normalized_sensors JOIN rul_labels USING (dataset, split, unit_nr, time_in_cycles)
WHERE rul_capped IS NOT NULL
GROUP BY dataset, sensor_no, rul_capped
