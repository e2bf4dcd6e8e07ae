"""DataFrame operators: ingest, routing, rolling state, windows, event time."""
