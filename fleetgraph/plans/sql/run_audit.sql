WITH ans AS (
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
)
SELECT run_id, finding, scenario_id, occurrences, finding <> 'unanswered_scenario' AS fatal FROM findings
