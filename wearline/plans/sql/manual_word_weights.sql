-- Each manual's TF-IDF vector at unit length, one row per word. DuckDB's lower() lacks the final sigma rule.
SELECT entry_no, word, idf, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY entry_no)) AS weight
FROM (
    SELECT entry_no, word, count(*) AS n,
           ln(((SELECT count(*) FROM manuals) + 1) / (count(*) OVER (PARTITION BY word) + 1)) AS idf
    FROM (SELECT entry_no, lower(regexp_replace(token, '(\pL)Σ$', '\1ς')) AS word
          FROM (SELECT entry_no, unnest(regexp_extract_all(concat(title, ': ', content), '[\p{L}\p{Nd}_]+')) AS token
                FROM manuals))
    GROUP BY entry_no, word
)
WHERE idf > 0
