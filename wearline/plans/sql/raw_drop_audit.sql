-- Completeness of each delivery.
-- uses: parse_telemetry_text, parse_rul_sidecars
WITH files AS (
    SELECT drop_id, dataset, list(DISTINCT source) AS sources,
           count(*) FILTER (status = 'ok') AS accepted_lines, count(*) FILTER (status <> 'ok') AS rejected_lines
    FROM (SELECT drop_id, dataset, source, status FROM parse_telemetry_text
          UNION ALL SELECT drop_id, dataset, 'RUL', NULL FROM parse_rul_sidecars)
    GROUP BY drop_id, dataset
), units AS (
    SELECT drop_id, dataset, count(tested) AS engines, count(tested) FILTER (rul IS NULL) AS unlabelled,
           count(*) FILTER (tested IS NULL) AS surplus
    FROM (SELECT DISTINCT drop_id, dataset, unit_nr, true AS tested
          FROM parse_telemetry_text WHERE source = 'test' AND status = 'ok')
    FULL JOIN parse_rul_sidecars USING (drop_id, dataset, unit_nr)
    GROUP BY ALL
)
SELECT drop_id, dataset,
       list_filter(['RUL', 'test', 'train'], lambda s: NOT list_contains(sources, s)) AS missing_files,
       accepted_lines, rejected_lines, coalesce(engines, 0) AS test_engines,
       coalesce(unlabelled, 0) AS unlabelled_engines, coalesce(surplus, 0) AS surplus_labels,
       len(sources) = 3 AND unlabelled_engines = 0 AS ready
FROM files LEFT JOIN units USING (drop_id, dataset)
