-- Mean and usable deviation of each setting in training.
-- uses: clean_readings
SELECT dataset, setting, count(*) AS readings, avg(value) AS mean,
       if(stddev_pop(value) < 1e-8, 1, stddev_pop(value)) AS std
FROM (SELECT dataset, 'op_setting_' || unnest([1, 2, 3]) AS setting, unnest(channels[1:3]) AS value
      FROM clean_readings WHERE split = 'train')
GROUP BY dataset, setting
