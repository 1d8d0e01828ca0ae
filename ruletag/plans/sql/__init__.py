"""Reference SQL for reports whose result plain SQL can state.

Each file computes one report with the same default parameters as its
function in :mod:`ruletag.plans`, over tables registered as views under
their own names (``inbox_messages``, ``tagged_history``, ...).  The SQL uses
only portable constructs and runs unchanged on DuckDB, which makes it an
independent check of the Spark plans.  Reports that depend on the Python
regex dialect of the rules have no entry here.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
