"""Order-independent sums of money.

A sum of doubles depends on the order in which partial sums meet, which
changes with partitioning. Summing a fixed-point decimal gives the same
answer on any cluster shape; the result is returned as DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point type used inside sums: 22 integer digits, 6 decimals.
SUM_DECIMAL = "decimal(28,6)"

# Values from here on do not fit the fixed-point type. They come from fields typed
# into the wrong column, such as invoice numbers, and are summed as doubles.
LARGE = 1e21


def exact_sum(col: Column | str) -> Column:
    """SUM as decimal where values fit it and as double where not, returned as DOUBLE; null when every value is null."""
    c = F.col(col) if isinstance(col, str) else col
    fits = F.sum(F.when(F.abs(c) < LARGE, c).cast(SUM_DECIMAL)).cast("double")
    return F.coalesce(fits + F.sum(F.when(F.abs(c) >= LARGE, c)), fits, F.sum(F.when(F.abs(c) >= LARGE, c)))


def exact_sum_state(col: Column | str) -> Column:
    """The decimal sum itself, to be summed again; values from ``LARGE`` on are left to :func:`large_sum`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(F.when(F.abs(c) < LARGE, c).cast(SUM_DECIMAL))


def large_sum(col: Column | str) -> Column:
    """The sum of the values that :func:`exact_sum_state` leaves out, 0 when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(F.when(F.abs(c) >= LARGE, c)), F.lit(0.0))


def sum_sql(column: str) -> str:
    """DuckDB expression of :func:`exact_sum`, used by the tests."""
    fits = f"CAST(SUM(CASE WHEN abs({column}) < {LARGE} THEN CAST({column} AS DECIMAL(28,6)) END) AS DOUBLE)"
    large = f"SUM(CASE WHEN abs({column}) >= {LARGE} THEN {column} END)"
    return f"coalesce({fits} + {large}, {fits}, {large})"
