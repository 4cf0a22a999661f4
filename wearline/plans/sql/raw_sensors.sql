-- One row per reading and raw sensor.
-- uses: clean_readings
SELECT dataset, split, unit_nr, time_in_cycles, unnest(range(1, 22))::INTEGER AS sensor_no,
       unnest(channels[4:]) AS value
FROM clean_readings
