"""Table creation and partition-replacing writes."""
