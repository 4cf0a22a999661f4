-- The best manuals by TF-IDF cosine for each search.
-- uses: manual_word_weights
WITH calls AS (
    SELECT DISTINCT call_id, query_text, coalesce(top_k, 3) AS top_k FROM tool_calls WHERE tool = 'search_manuals'
), asked AS (
    SELECT call_id, word, count(*) * idf / sqrt(sum((count(*) * idf) ** 2) OVER (PARTITION BY call_id)) AS share
    FROM (SELECT call_id, lower(regexp_replace(token, '(\pL)Σ$', '\1ς')) AS word
          FROM (SELECT call_id, unnest(regexp_extract_all(query_text, '[\p{L}\p{Nd}_]+')) AS token FROM calls))
    JOIN (SELECT DISTINCT word, idf FROM manual_word_weights) USING (word)
    GROUP BY call_id, word, idf
)
SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY round(relevance_score, 9) DESC, entry_no)::INTEGER
           AS match_rank,
       entry_no, id, relevance_score
FROM (SELECT call_id, entry_no, sum(share * weight) AS relevance_score
      FROM asked JOIN manual_word_weights USING (word) GROUP BY ALL)
JOIN calls USING (call_id) JOIN manuals USING (entry_no)
QUALIFY match_rank <= top_k
