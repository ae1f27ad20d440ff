"""Graph building blocks over keyed tables: nodes, edges, traversals, checks and snapshots."""
