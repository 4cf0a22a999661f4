-- Delivered sensor lines, judged token by token.
WITH lines AS (
    SELECT drop_id, file_name[-9:-5] AS dataset, split_part(file_name, '_', 1) AS source, line_no,
           regexp_extract_all(line_text, '[^ \t\n\v\f\r]+') AS tokens
    FROM raw_lines WHERE regexp_full_match(file_name, '(train|test)_FD00[1-4]\.txt')
), judged AS (
    SELECT *, CASE
        WHEN len(tokens) <> 26 THEN 'field_count'
        WHEN len(list_filter(tokens[1:2], lambda t: regexp_full_match(t, '[0-9]{1,18}'))) = 2
         AND len(list_filter(tokens[3:], lambda t: isfinite(try_cast(t AS DOUBLE))
                 AND regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 24 THEN 'ok'
        ELSE 'bad_value' END AS status
    FROM lines WHERE len(tokens) > 0
)
SELECT drop_id, dataset, source, line_no, status,
       if(status = 'ok', try_cast(tokens[1] AS BIGINT), NULL) AS unit_nr,
       if(status = 'ok', try_cast(tokens[2] AS BIGINT), NULL) AS time_in_cycles,
       if(status = 'ok', try_cast(tokens[3:] AS DOUBLE[]), NULL) AS channels
FROM judged
