"""Rule-based text-message classification on Spark.

A table of regex rules (three required patterns, a veto pattern and a
two-level label hierarchy) is turned into native Spark column expressions.
Messages are tagged with labels, a time-of-day slot and a weekend flag, and
the hits are kept in tables partitioned by date and batch.  Around that core
sit scans, partition-replacing sinks, cohort delivery with look-back windows,
rule audits and label analytics.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Python UDFs defined in this package are pickled with their code, so
    # executors need no installed copy of the package.
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
