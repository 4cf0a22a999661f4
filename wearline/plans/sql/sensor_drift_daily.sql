-- Daily sensor means in service against training.
-- uses: normalized_sensors, clean_readings
SELECT dataset, received_at::DATE AS received_day, sensor_no, count(*) AS readings, avg(value) AS day_mean,
       (day_mean - mean) / if(std < 1e-8, 1, std) AS drift, abs(drift) > 1 AS drifted
FROM normalized_sensors JOIN clean_readings USING (dataset, split, unit_nr, time_in_cycles)
JOIN (SELECT dataset, sensor_no, avg(value) AS mean, stddev_pop(value) AS std
      FROM normalized_sensors WHERE split = 'train' GROUP BY ALL) USING (dataset, sensor_no)
WHERE split = 'test'
GROUP BY dataset, received_day, sensor_no, mean, std
