-- The full answer to each triage call, worked out from its own copy of the history that it could see.
-- uses: current_models, manual_word_weights
WITH calls AS (
    SELECT DISTINCT call_id, called_at, upper(coalesce(dataset, 'FD001')) AS dataset, engine_id AS unit_nr,
           if(isfinite(rul_threshold), rul_threshold, 30) AS threshold
    FROM tool_calls WHERE tool = 'triage'
), complete AS (
    SELECT *, list_value(*COLUMNS('^(op_setting|sensor)_\d+$')) AS channels FROM telemetry
    WHERE split = 'test' AND time_in_cycles IS NOT NULL AND regexp_full_match(dataset, 'FD00[1-4]')
), seen AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY time_in_cycles) AS place,
           count(*) OVER (PARTITION BY call_id) AS n
    FROM (SELECT call_id, dataset, time_in_cycles, arg_max(channels, reading_id) AS channels
          FROM calls JOIN complete USING (dataset, unit_nr)
          WHERE received_at <= called_at AND len(list_filter(channels, lambda x: isfinite(x))) = 24
          GROUP BY ALL)
), windows AS (
    SELECT *, list_position(distances, list_min(distances)) AS regime
    FROM (SELECT call_id, time_in_cycles, channels, op_mean, op_std, sensor_means, sensor_stds, bias,
                 unnest(weights[if(place = 1, 1, context_length - n + place):context_length - n + place]) AS w,
                 [list_sum([((channels[i] - op_mean[i]) / op_std[i] - center[i]) ** 2 FOR i IN [1, 2, 3]])
                  FOR center IN regime_centers] AS distances
          FROM seen JOIN current_models USING (dataset) WHERE place > n - context_length)
), scores AS (
    SELECT call_id, max(time_in_cycles) AS latest_cycle, arg_max(regime - 1, time_in_cycles) AS operating_regime,
           arg_max(channels[4:], time_in_cycles) AS latest_sensors,
           greatest(0, max(bias) + sum(list_sum([
               w[i] * (channels[i] - (op_mean || sensor_means[regime])[i]) / (op_std || sensor_stds[regime])[i]
               FOR i IN range(1, 25)
           ]))) AS predicted_rul
    FROM windows GROUP BY call_id
), shifts AS (
    SELECT call_id, sensor_no,
           (abs(avg(value) FILTER (recent) - avg(value) FILTER (baseline))
            + abs(arg_max(value, place) - arg_min(value, place) FILTER (recent)) / 2)
           / if(stddev_pop(value) FILTER (baseline) < 1e-6, 1, stddev_pop(value) FILTER (baseline)) AS score
    FROM (SELECT call_id, place, unnest(range(1, 22)) AS sensor_no, unnest(channels[4:]) AS value,
                 least(20, greatest(5, n // 4)) AS m, place > n - m AS recent, place <= greatest(m, n - m) AS baseline
          FROM seen JOIN scores USING (call_id) JOIN calls USING (call_id) WHERE predicted_rul < threshold)
    GROUP BY call_id, sensor_no
), causes AS (
    SELECT call_id, string_agg('sensor_' || sensor_no, ', ' ORDER BY sensor_rank) AS names,
           CASE WHEN bool_or(sensor_no IN (2, 3, 4, 11))
                THEN ['core-temperature or turbine-efficiency degradation',
                      'core temperature turbine efficiency degradation']
                WHEN bool_or(sensor_no IN (7, 8, 9))
                THEN ['compressor pressure-performance degradation', 'compressor pressure performance degradation']
                WHEN bool_or(sensor_no IN (12, 13, 14))
                THEN ['fuel-flow or bypass-flow anomaly', 'fuel flow bypass flow anomaly']
                WHEN bool_or(sensor_no IN (15, 16, 17, 20, 21))
                THEN ['rotational-speed or cooling-system degradation', 'rotational speed cooling system degradation']
                ELSE ['multivariate engine-performance degradation', 'multivariate engine degradation'] END AS cause,
           string_agg('sensor_' || sensor_no || ' (anomaly score ' || round(score::DECIMAL(38, 6), 2) || ')', ', '
                      ORDER BY sensor_rank) AS evidence
    FROM (SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY round(score, 6) DESC, sensor_no) AS sensor_rank
          FROM shifts)
    WHERE sensor_rank <= 3 GROUP BY call_id
), asked AS (
    SELECT call_id, word, count(*) * idf / sqrt(sum((count(*) * idf) ** 2) OVER (PARTITION BY call_id)) AS share
    FROM (SELECT call_id, unnest(regexp_extract_all(
                     'turbofan maintenance manual ' || cause[2] || ' evidence ' || names, '\w+')) AS word
          FROM causes)
    JOIN (SELECT DISTINCT word, idf FROM manual_word_weights) USING (word)
    GROUP BY call_id, word, idf
), matches AS (
    SELECT call_id, list(id ORDER BY match_rank) AS ids, list(title ORDER BY match_rank) AS titles,
           list(score ORDER BY match_rank) AS relevances
    FROM (SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY round(score, 9) DESC, entry_no) AS match_rank
          FROM (SELECT call_id, entry_no, sum(share * weight) AS score
                FROM asked JOIN manual_word_weights USING (word) GROUP BY ALL))
    JOIN manuals USING (entry_no)
    WHERE match_rank <= 2 GROUP BY call_id
), answered AS (
    SELECT *, predicted_rul < threshold AS anomaly,
           CASE WHEN NOT regexp_full_match(dataset, 'FD00[1-4]') THEN 'unsupported_dataset'
                WHEN run_tag IS NULL THEN 'no_model' WHEN predicted_rul IS NULL THEN 'engine_not_found'
                ELSE 'ok' END AS status,
           CASE WHEN predicted_rul >= threshold THEN NULL WHEN predicted_rul < 15 THEN 'HIGH'
                WHEN predicted_rul < 30 THEN 'MEDIUM' WHEN predicted_rul >= 30 THEN 'LOW' END AS priority,
           'Suspected ' || cause[1] || '. Evidence: ' || evidence || '.' AS failure_mode_id
    FROM calls LEFT JOIN (SELECT dataset, run_tag FROM current_models) USING (dataset)
    LEFT JOIN scores USING (call_id) LEFT JOIN causes USING (call_id) LEFT JOIN matches USING (call_id)
)
SELECT call_id, dataset, unit_nr AS engine_id, status,
       CASE WHEN status <> 'ok' THEN 'Prediction failed: ' || status
            WHEN anomaly THEN printf(
                'Maintenance action recommended for %s engine %d. Proposed priority: %s. Predicted RUL: %.1f cycles.',
                dataset, unit_nr, priority, predicted_rul)
            ELSE printf('Engine %d (%s) is healthy. Model-predicted RUL %.1f cycles is above the %.0f-cycle threshold.',
                        unit_nr, dataset, predicted_rul, round(threshold)) END AS decision,
       latest_cycle, operating_regime, latest_sensors, predicted_rul, anomaly, priority, failure_mode_id,
       printf('PROPOSED WORK ORDER — %s engine %d. Predicted RUL: %.1f cycles. Suspected condition: %s.',
              dataset, unit_nr, predicted_rul, failure_mode_id) AS description,
       if(anomaly, coalesce(ids, []), NULL) AS manual_ids, if(anomaly, coalesce(titles, []), NULL) AS manual_titles,
       if(anomaly, coalesce(relevances, []), NULL) AS manual_scores
FROM answered
