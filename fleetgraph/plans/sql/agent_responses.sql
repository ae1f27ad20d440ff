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
)
SELECT run_id, position, agent_type, scenario_id, answer, verdict FROM resp
