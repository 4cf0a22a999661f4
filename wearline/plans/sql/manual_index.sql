-- Stripped text and unit vector of every manual entry.
SELECT entry_no, id, title, stripped AS content, concat(title, ': ', stripped) AS doc_text, indexed,
       if(indexed, [if(length = 0, 0, x::DOUBLE / length) FOR x IN embedding], NULL) AS unit_vector
FROM (
    SELECT *, regexp_replace(content, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS stripped,
           (len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64) IS TRUE AS indexed,
           sqrt(list_sum([x::DOUBLE ** 2 FOR x IN embedding IF isfinite(x)])) AS length
    FROM manuals
)
