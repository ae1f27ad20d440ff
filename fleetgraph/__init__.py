"""fleetgraph: a PySpark engine that treats keyed fleet tables as a property graph.

Sub-packages:

- ``sources``    reading and loading the entity tables, run files and event envelopes
- ``functions``  column expressions shared by the jobs (enumerations, code lists, text, geometry)
- ``operators``  graph building blocks: nodes, edges, traversals, checks, snapshots
- ``plans``      the fleet's analytic jobs: competency queries, business questions,
                 answer scoring and the schema catalog
- ``streaming``  event decoding, restartable ingest and event-derived state
"""

__all__ = ["session", "ontology"]
