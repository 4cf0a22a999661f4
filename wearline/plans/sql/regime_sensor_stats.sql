-- Mean and usable deviation of each sensor per regime in training.
-- uses: raw_sensors, assign_regimes
SELECT dataset, operating_regime, sensor_no, count(*) AS readings, avg(value) AS mean,
       if(stddev_pop(value) < 1e-8, 1, stddev_pop(value)) AS std
FROM raw_sensors JOIN assign_regimes USING (dataset, split, unit_nr, time_in_cycles)
WHERE split = 'train'
GROUP BY dataset, operating_regime, sensor_no
