-- The two best manuals for each engine below 30 cycles.
-- uses: fleet_scoring, root_cause_hypotheses, manual_word_weights
WITH engines AS (
    SELECT dataset, unit_nr, 'turbofan maintenance manual ' || CASE
               WHEN hypothesis LIKE '%core-temperature%' THEN 'core temperature turbine efficiency degradation'
               WHEN hypothesis LIKE '%compressor%' THEN 'compressor pressure performance degradation'
               WHEN hypothesis LIKE '%fuel-flow%' THEN 'fuel flow bypass flow anomaly'
               WHEN hypothesis LIKE '%rotational-speed%' THEN 'rotational speed cooling system degradation'
               ELSE 'multivariate engine degradation'
           END || ' evidence ' || array_to_string(top_sensors, ', ') AS query_text
    FROM fleet_scoring JOIN root_cause_hypotheses USING (dataset, unit_nr) WHERE predicted_rul < 30
), asked AS (
    SELECT dataset, unit_nr, query_text, word,
           count(*) * idf / sqrt(sum((count(*) * idf) ** 2) OVER (PARTITION BY dataset, unit_nr)) AS share
    FROM (SELECT *, unnest(regexp_extract_all(query_text, '\w+')) AS word FROM engines)
    JOIN (SELECT DISTINCT word, idf FROM manual_word_weights) USING (word)
    GROUP BY dataset, unit_nr, query_text, word, idf
)
SELECT dataset, unit_nr,
       row_number() OVER (PARTITION BY dataset, unit_nr ORDER BY round(relevance_score, 9) DESC, entry_no)::INTEGER
           AS match_rank,
       query_text, entry_no, id, title, relevance_score
FROM (SELECT dataset, unit_nr, query_text, entry_no, sum(share * weight) AS relevance_score
      FROM asked JOIN manual_word_weights USING (word) GROUP BY ALL)
JOIN manuals USING (entry_no)
QUALIFY match_rank <= 2
