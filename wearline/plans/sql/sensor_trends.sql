-- Raw and smoothed sensors of the engines in service.
-- uses: raw_sensors, rul_labels
SELECT dataset, unit_nr, time_in_cycles, sequence_no, rul,
       list(value ORDER BY sensor_no) AS sensors, list(mean ORDER BY sensor_no) AS smoothed
FROM (SELECT *, row_number() OVER w AS sequence_no, avg(value) OVER w AS mean FROM raw_sensors WHERE split = 'test'
      WINDOW w AS (PARTITION BY dataset, unit_nr, sensor_no ORDER BY time_in_cycles ROWS 9 PRECEDING))
JOIN rul_labels USING (dataset, split, unit_nr, time_in_cycles)
GROUP BY dataset, unit_nr, time_in_cycles, sequence_no, rul
