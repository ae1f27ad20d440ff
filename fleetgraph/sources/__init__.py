"""Reading, typing and loading fleet tables, run files and event envelopes."""
