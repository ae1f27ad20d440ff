WITH bank AS (
  SELECT run_id, CAST(i - 1 AS INTEGER) AS position, scenarios[i] AS s
  FROM agent_runs, generate_series(1, len(scenarios)) AS t(i)
  WHERE scenarios IS NOT NULL
),
first_s AS (
  SELECT run_id, s.scenario_id AS scenario_id, arg_min(s, position) AS s
  FROM bank WHERE s.scenario_id IS NOT NULL GROUP BY ALL
)
SELECT run_id, position, s.scenario_id, s.domain, s.user_question,
       coalesce(s.required_scope_tables, []) AS required_scope_tables,
       coalesce(s.gold_label, '') AS gold_label, coalesce(s.explanation, '') AS explanation,
       coalesce(s.action_policy, 'recommend_only') AS action_policy,
       coalesce(s.ambiguity_expected, false) AS ambiguity_expected,
       coalesce(s.required_relationships, []) AS required_relationships,
       CAST(coalesce(s.expected_join_hops, 0) AS INTEGER) AS expected_join_hops,
       coalesce(s.naked_agent_trap, '') AS naked_agent_trap,
       coalesce(s.ontology_signals, []) AS ontology_signals,
       s.gold_numeric_value,
       coalesce(s.gold_numeric_tolerance_pct, 1.0) AS gold_numeric_tolerance_pct,
       coalesce(s.gold_numeric_description, '') AS gold_numeric_description
FROM bank
