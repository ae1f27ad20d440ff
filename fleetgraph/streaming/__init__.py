"""Fleet event envelopes: decoding, restartable streaming ingest and event-derived state.

Every job here has a batch form over a DataFrame of envelopes (a table or the ledger the
streaming ingest writes) and the streaming ingest keeps those inputs exact: each event id
once, at its first arrival, with late and out-of-order events kept.
"""
