-- The population stability index of each sensor.
-- uses: normalized_sensors
WITH bins AS (
    SELECT dataset, sensor_no, count(*) FILTER (split = 'train') AS train_readings,
           count(*) FILTER (split = 'test') AS test_readings,
           (count(*) FILTER (split = 'train' AND own_bin = bin) + 0.5) / (train_readings + 3.5) AS train_share,
           (count(*) FILTER (split = 'test' AND own_bin = bin) + 0.5) / (test_readings + 3.5) AS test_share
    FROM (SELECT *, len([edge FOR edge IN [-2.5, -1.5, -0.5, 0.5, 1.5, 2.5] IF value >= edge]) AS own_bin
          FROM normalized_sensors), range(7) AS all_bins(bin)
    GROUP BY dataset, sensor_no, bin
)
SELECT dataset, sensor_no, train_readings, test_readings,
       sum((test_share - train_share) * ln(test_share / train_share)) AS psi
FROM bins WHERE train_readings > 0 AND test_readings > 0
GROUP BY ALL
