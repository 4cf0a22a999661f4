-- One complete reading per engine and cycle: the one with the highest id.
SELECT dataset, split, unit_nr, time_in_cycles, reading_id, received_at, channels
FROM (SELECT *, list_value(*COLUMNS('^(op_setting|sensor)_\d+$')) AS channels FROM telemetry)
WHERE unit_nr IS NOT NULL AND time_in_cycles IS NOT NULL AND len(list_filter(channels, lambda x: isfinite(x))) = 24
QUALIFY row_number() OVER (PARTITION BY dataset, split, unit_nr, time_in_cycles ORDER BY reading_id DESC) = 1
