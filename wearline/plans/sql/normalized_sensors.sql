-- One row per reading and normalized sensor.
-- uses: normalize_readings
SELECT dataset, split, unit_nr, time_in_cycles, unnest(range(1, 22))::INTEGER AS sensor_no,
       unnest(features[4:]) AS value
FROM normalize_readings
