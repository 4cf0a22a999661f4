-- Each reading's distance from the engine's first twenty.
-- uses: normalized_sensors
SELECT dataset, split, unit_nr, time_in_cycles, avg(abs(value - baseline)) AS health_index,
       avg(avg(abs(value - baseline)))
           OVER (PARTITION BY dataset, split, unit_nr ORDER BY time_in_cycles ROWS 9 PRECEDING)
           AS smoothed_index
FROM normalized_sensors
JOIN (SELECT dataset, split, unit_nr, sensor_no, list_avg(arg_min(value, time_in_cycles, 20)) AS baseline
      FROM normalized_sensors GROUP BY ALL) USING (dataset, split, unit_nr, sensor_no)
GROUP BY dataset, split, unit_nr, time_in_cycles
