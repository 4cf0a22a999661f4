-- Rolling statistics over 56 readings.
-- uses: normalize_readings
SELECT dataset, split, unit_nr, time_in_cycles AS end_cycle, list(mean ORDER BY channel) AS means,
       list(std ORDER BY channel) AS stds, list(value ORDER BY channel) AS lasts, list(delta ORDER BY channel) AS deltas
FROM (
    SELECT *, avg(value) OVER w AS mean, stddev_pop(value) OVER w AS std, value - first_value(value) OVER w AS delta
    FROM (SELECT * EXCLUDE (features), unnest(range(24)) AS channel, unnest(features) AS value FROM normalize_readings)
    WINDOW w AS (PARTITION BY dataset, split, unit_nr, channel ORDER BY time_in_cycles ROWS 55 PRECEDING)
    QUALIFY count(*) OVER w = 56
)
GROUP BY dataset, split, unit_nr, time_in_cycles
