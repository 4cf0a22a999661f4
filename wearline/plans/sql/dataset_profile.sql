-- Size, conditions and missing cells per dataset and split.
-- uses: null_profile
SELECT dataset, split, count(*) AS row_count, count(DISTINCT unit_nr) AS engines,
       ['op_setting_1', 'op_setting_2', 'op_setting_3'] AS setting_columns, 21 AS sensor_columns,
       count(DISTINCT list_transform([op_setting_1, op_setting_2, op_setting_3], lambda x: if(isnan(x), NULL, x + 0)))
           AS distinct_conditions,
       any_value(missing) AS missing_values
FROM telemetry
JOIN (SELECT dataset, split, sum(null_count + nan_count)::BIGINT AS missing FROM null_profile GROUP BY ALL)
    USING (dataset, split)
GROUP BY dataset, split
