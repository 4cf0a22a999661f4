-- The valid checkpoints, with usable deviations and a mark on each dataset's newest.
-- uses: checkpoint_validation
SELECT * REPLACE (
           list_transform(op_std, lambda s: if(s < 1e-8, 1, s)) AS op_std,
           list_transform(sensor_stds, lambda line: list_transform(line, lambda s: if(s < 1e-8, 1, s))) AS sensor_stds),
       row_number() OVER (PARTITION BY dataset ORDER BY run_tag DESC, file_path DESC) = 1 AS is_current
FROM checkpoints
WHERE file_path IN (SELECT file_path FROM checkpoint_validation WHERE valid)
