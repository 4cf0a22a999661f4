-- The best manuals by cosine for each search, found by comparing every pair.
-- uses: manual_index
WITH calls AS MATERIALIZED (
    SELECT DISTINCT call_id, query_vector::DOUBLE[] AS vector, coalesce(top_k, 3) AS top_k
    FROM tool_calls
    WHERE tool = 'search_manuals' AND len(query_vector) = 64 AND len([x FOR x IN query_vector IF isfinite(x)]) = 64
), pairs AS (
    SELECT call_id, top_k, entry_no,
           coalesce(list_dot_product(vector, unit_vector) / nullif(sqrt(list_dot_product(vector, vector)), 0), 0)
               AS relevance_score,
           row_number() OVER (PARTITION BY call_id ORDER BY round(relevance_score, 9) DESC, entry_no)::INTEGER
               AS match_rank
    FROM calls, manual_index WHERE indexed
)
SELECT call_id, match_rank, entry_no, id, title, content, relevance_score
FROM pairs JOIN manual_index USING (entry_no) WHERE match_rank <= top_k
