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
j AS (SELECT r.*, trim(regexp_replace(lower(r.answer), '[\t\n\x{0B}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}_/-]+', ' ', 'g')) AS na, coalesce(f.s.ontology_signals, []) AS sig FROM resp r JOIN first_s f USING (run_id, scenario_id))
SELECT run_id, position, agent_type, scenario_id,
       list_filter(sig, lambda x: contains(na, trim(regexp_replace(lower(x), '[\t\n\x{0B}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}_/-]+', ' ', 'g')))) AS matched,
       list_filter(sig, lambda x: NOT contains(na, trim(regexp_replace(lower(x), '[\t\n\x{0B}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}_/-]+', ' ', 'g')))) AS missing,
       CASE WHEN len(sig) > 0 THEN len(list_filter(sig, lambda x: NOT contains(na, trim(regexp_replace(lower(x), '[\t\n\x{0B}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}_/-]+', ' ', 'g'))))) = 0 END AS passed
FROM j
