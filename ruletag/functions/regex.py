"""Regex dialect handling.

Rules are written for Python 3's ``re`` module, while Spark's ``rlike`` runs
``java.util.regex``.  Two inline flags close most of the gap:

* ``d`` (UNIX_LINES): ``.`` then excludes only ``\\n``, as in Python, instead of
  every line terminator (``\\r``, ``\\u0085``, ``\\u2028``, ``\\u2029``).
* ``U`` (UNICODE_CHARACTER_CLASS): ``\\d``, ``\\w``, ``\\b``, ``\\s`` and case-insensitive
  matching become Unicode-aware, as Python's defaults for ``str`` patterns.

Constructs that the two dialects read differently (or that only one accepts)
are rejected when rules are loaded rather than translated; no regex parser is
involved.
"""

from __future__ import annotations

import re
import warnings

# Inline flags prepended to every rule pattern before it reaches rlike.
ENGINE_FLAGS = "(?dU)"

# Constructs read differently across dialects: named groups in Python syntax,
# a repeat with no lower bound, Python's absolute end anchor, Java's class
# intersection.
_DIALECT_TRAPS = [
    ("(?P<", re.compile(r"\(\?P<")),
    ("{,n}", re.compile(r"(?<!\\)\{,\d*\}")),
    ("\\Z", re.compile(r"(?<!\\)(?:\\\\)*\\Z")),
    ("&&", re.compile(r"&&")),
]


def engine_pattern(pattern: str) -> str:
    """The pattern as Spark must run it to keep Python's meaning."""
    return ENGINE_FLAGS + pattern


def python_compile_error(pattern: str) -> str | None:
    """The error message if ``pattern`` does not compile as a Python 3 regex."""
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            re.compile(pattern)
    except (re.error, TypeError, ValueError, OverflowError, RecursionError) as exc:
        return str(exc)
    return None


def dialect_traps(pattern: str) -> list[str]:
    """Constructs in ``pattern`` that other dialects read differently."""
    return [name for name, rx in _DIALECT_TRAPS if rx.search(pattern)]


def pattern_problem(pattern: str | None) -> str | None:
    """Why a non-empty pattern cell is unusable, or None when it is fine."""
    if pattern is None or pattern == "":
        return None
    err = python_compile_error(pattern)
    if err is not None:
        return f"does not compile: {err}"
    traps = dialect_traps(pattern)
    if traps:
        return "uses " + ", ".join(traps)
    return None
