-- Delivered true-life files, with the position of a line as its unit.
SELECT drop_id, file_name[5:9] AS dataset,
       row_number() OVER (PARTITION BY drop_id, file_name ORDER BY line_no) AS unit_nr, line_no,
       if(regexp_full_match(content, '[0-9]{1,9}'), try_cast(content AS INTEGER), NULL) AS rul
FROM (SELECT *, regexp_replace(line_text, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS content FROM raw_lines)
WHERE regexp_full_match(file_name, 'RUL_FD00[1-4]\.txt') AND content <> ''
