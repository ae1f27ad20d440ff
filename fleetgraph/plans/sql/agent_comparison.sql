WITH q AS (
  SELECT run_id, CAST(i - 1 AS INTEGER) AS position, per_question[i] AS q
  FROM agent_runs, generate_series(1, len(per_question)) AS t(i)
),
raw AS (
  SELECT run_id, position, 'naked' AS agent_type, q.scenario_id AS scenario_id,
         q.actual_answer_naked AS raw_answer, q.evaluation_judgement_naked AS judgement,
         q.evaluation_result_naked AS result, q.evaluation_status_naked AS status FROM q
  UNION ALL
  SELECT run_id, position, 'ontology', q.scenario_id,
         q.actual_answer_ontology, q.evaluation_judgement_ontology,
         q.evaluation_result_ontology, q.evaluation_status_ontology FROM q
),
resp AS (
  SELECT run_id, position, agent_type, scenario_id, coalesce(raw_answer, '') AS answer,
         coalesce(CASE WHEN judgement THEN 'yes' WHEN NOT judgement THEN 'no' END,
                  CASE WHEN lower(trim(result)) IN ('yes', 'true', '1') THEN 'yes' WHEN lower(trim(result)) IN ('no', 'false', '0') THEN 'no' WHEN lower(trim(result)) = 'unclear' THEN 'unclear' END, CASE WHEN lower(trim(status)) IN ('yes', 'true', '1') THEN 'yes' WHEN lower(trim(status)) IN ('no', 'false', '0') THEN 'no' WHEN lower(trim(status)) = 'unclear' THEN 'unclear' END, '') AS verdict
  FROM raw
),
bank AS (
  SELECT run_id, CAST(i - 1 AS INTEGER) AS position, scenarios[i] AS s
  FROM agent_runs, generate_series(1, len(scenarios)) AS t(i)
  WHERE scenarios IS NOT NULL
),
first_s AS (
  SELECT run_id, s.scenario_id AS scenario_id, arg_min(s, position) AS s
  FROM bank WHERE s.scenario_id IS NOT NULL GROUP BY ALL
),
ans AS (
  SELECT run_id, q.scenario_id AS scenario_id FROM agent_runs, unnest(per_question) AS u(q)
),
bk AS (
  SELECT run_id, s.scenario_id AS scenario_id FROM agent_runs, unnest(scenarios) AS u(s)
  WHERE len(scenarios) > 0
),
ac AS (SELECT run_id, scenario_id, count(*) AS occurrences FROM ans
       WHERE scenario_id IS NOT NULL AND scenario_id <> '' GROUP BY ALL),
bc AS (SELECT run_id, scenario_id, count(*) AS occurrences FROM bk WHERE scenario_id IS NOT NULL GROUP BY ALL),
findings AS (
  SELECT run_id, 'empty_bank' AS finding, CAST(NULL AS VARCHAR) AS scenario_id, CAST(0 AS BIGINT) AS occurrences
  FROM agent_runs WHERE scenarios IS NULL OR len(scenarios) = 0
  UNION ALL
  SELECT run_id, 'missing_answer_id', NULL, count(*) FROM ans
  WHERE scenario_id IS NULL OR scenario_id = '' GROUP BY run_id
  UNION ALL
  SELECT run_id, 'repeated_answer_id', scenario_id, occurrences FROM ac WHERE occurrences > 1
  UNION ALL
  SELECT run_id, 'repeated_bank_id', scenario_id, occurrences FROM bc WHERE occurrences > 1
  UNION ALL
  SELECT ac.run_id, 'unknown_answer_id', ac.scenario_id, ac.occurrences FROM ac
  WHERE ac.run_id IN (SELECT run_id FROM agent_runs WHERE len(scenarios) > 0)
    AND NOT EXISTS (SELECT 1 FROM bc WHERE bc.run_id = ac.run_id AND bc.scenario_id = ac.scenario_id)
  UNION ALL
  SELECT bc.run_id, 'unanswered_scenario', bc.scenario_id, bc.occurrences FROM bc
  WHERE NOT EXISTS (SELECT 1 FROM ac WHERE ac.run_id = bc.run_id AND ac.scenario_id = bc.scenario_id)
),
fatal AS (SELECT DISTINCT run_id FROM findings WHERE finding <> 'unanswered_scenario'),
j AS (
  SELECT r.*, coalesce(f.s.ontology_signals, []) AS sig, f.s.gold_numeric_value AS gold,
         coalesce(f.s.gold_numeric_tolerance_pct, 1.0) AS tol, trim(regexp_replace(lower(r.answer), '[\t\n\x{0B}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}_/-]+', ' ', 'g')) AS na, f.s.domain AS domain
  FROM resp r JOIN first_s f USING (run_id, scenario_id)
  WHERE r.run_id NOT IN (SELECT run_id FROM fatal)
),
sc AS (
  SELECT run_id, position, agent_type, scenario_id,
         verdict IN ('yes', 'no', 'unclear') AS v_scored, verdict = 'yes' AS v_ok,
         len(sig) > 0 AS s_scored,
         len(sig) > 0 AND len(list_filter(sig, lambda x: NOT contains(na, trim(regexp_replace(lower(x), '[\t\n\x{0B}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}_/-]+', ' ', 'g'))))) = 0 AS s_ok,
         gold IS NOT NULL AS n_scored,
         gold IS NOT NULL AND coalesce(list_bool_or(list_transform(list_transform(regexp_extract_all(answer, '-?\$?[0-9][0-9,]*(?:\.[0-9]+)?'), lambda n: TRY_CAST(replace(replace(n, ',', ''), '$', '') AS DOUBLE)), lambda n: CASE WHEN gold <> 0 THEN abs(n - gold) <= abs(gold) * tol / 100.0 ELSE abs(n) <= abs(tol) END)), false) AS n_ok
  FROM j
),
scores AS (
  SELECT run_id, position, agent_type, scenario_id,
         s_scored AND s_ok AS signals_correct, n_scored AND n_ok AS numeric_correct,
         CAST((v_scored AND v_ok)::INT + (s_scored AND s_ok)::INT + (n_scored AND n_ok)::INT AS INTEGER) AS total_score,
         CAST(v_scored::INT + s_scored::INT + n_scored::INT AS INTEGER) AS max_score
  FROM sc
),
per AS (
  SELECT run_id, scenario_id,
         max(total_score) FILTER (WHERE agent_type = 'naked') AS naked_total,
         max(max_score) FILTER (WHERE agent_type = 'naked') AS naked_max,
         max(total_score) FILTER (WHERE agent_type = 'ontology') AS ontology_total,
         max(max_score) FILTER (WHERE agent_type = 'ontology') AS ontology_max
  FROM scores GROUP BY run_id, scenario_id
)
SELECT per.run_id, per.scenario_id, f.s.domain AS domain, naked_total, naked_max, ontology_total, ontology_max,
       CASE WHEN naked_total IS NULL OR ontology_total IS NULL THEN NULL
            WHEN naked_total > ontology_total THEN 'naked'
            WHEN naked_total < ontology_total THEN 'ontology' ELSE 'tie' END AS winner
FROM per LEFT JOIN first_s f USING (run_id, scenario_id)
