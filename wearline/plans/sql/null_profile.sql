-- Null, NaN and infinite cells per column.
SELECT dataset, split, column_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (isnan(cell)) AS nan_count,
       count(*) FILTER (isinf(cell)) AS infinite_count,
       (null_count + nan_count) / row_count AS missing_share
FROM (SELECT dataset, split, COLUMNS('^(unit_nr|time_in_cycles|op_setting_\d|sensor_\d+)$')::DOUBLE FROM telemetry)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, split))))
GROUP BY dataset, split, column_name
