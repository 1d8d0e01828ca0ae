"""Structured Streaming jobs over the message table.

Messages are read as a file stream with the declared all-string schema;
progress and state live in a checkpoint folder, so a stopped query restarts
where it left off.  Sinks are exactly-once: the Parquet file sink commits
through its own log, and ``foreachBatch`` sinks write whole batch folders
keyed by batch id, so a replayed batch replaces its own output.
"""
