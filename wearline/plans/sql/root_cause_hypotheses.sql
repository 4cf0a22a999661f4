-- The hypothesis that an engine's three most shifted sensors point to.
-- uses: sensor_shift_scores
SELECT dataset, unit_nr, list('sensor_' || sensor_no ORDER BY sensor_rank) AS top_sensors,
       CASE WHEN bool_or(sensor_no IN (2, 3, 4, 11)) THEN 'Suspected core-temperature or turbine-efficiency degradation'
            WHEN bool_or(sensor_no IN (7, 8, 9)) THEN 'Suspected compressor pressure-performance degradation'
            WHEN bool_or(sensor_no IN (12, 13, 14)) THEN 'Suspected fuel-flow or bypass-flow anomaly'
            WHEN bool_or(sensor_no IN (15, 16, 17, 20,
            21)) THEN 'Suspected rotational-speed or cooling-system degradation'
            ELSE 'Suspected multivariate engine-performance degradation' END AS hypothesis,
       string_agg('sensor_' || sensor_no || ' (anomaly score ' || round(score::DECIMAL(38, 6), 2) || ')', ', '
                  ORDER BY sensor_rank) AS evidence
FROM sensor_shift_scores WHERE sensor_rank <= 3
GROUP BY dataset, unit_nr
