"""Jobs and reports over the message, rule, history and cohort tables.

Each public function of the modules here takes ``(spark, data_dir)`` where
``data_dir`` holds one Parquet file per table (``inbox_messages.parquet``,
``rule_catalog.parquet``, ...), runs one job or report over the whole tables
and returns its result as a DataFrame.  The reusable pieces live in
:mod:`ruletag.operators`, :mod:`ruletag.sources` and :mod:`ruletag.sinks`.
"""
