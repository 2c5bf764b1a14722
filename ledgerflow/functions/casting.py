"""Null-token replacement and lenient casts from raw text.

A value that does not parse becomes null instead of failing the job, so one
bad field never stops a run; the quality gate then decides what to do with
the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schema import NULL_TOKENS

# Plain decimal or exponent syntax: optional sign, digits with an optional
# fraction or a leading point, optional exponent. Rejects decimal commas,
# words, inf and NaN, which Spark's own cast would accept. ``\z`` is the very end;
# ``$`` would also match before a final line break.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A calendar date, optionally followed by a time of day; the values are
# checked for being real separately.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def null_token_literals() -> list[Column]:
    """The null tokens as literal columns, built once and shared by every column a scan cleans."""
    return [F.lit(token) for token in NULL_TOKENS]


def null_tokens_to_null(col: Column, tokens: Sequence[Column] | None = None) -> Column:
    """The value, or null when it is empty or one of the null tokens as a whole.

    ``tokens`` are the literals of :func:`null_token_literals`; passing them
    saves building them again for each of many columns.
    """
    return F.when(col.isin(*(tokens or null_token_literals())), F.lit(None).cast("string")).otherwise(col)


def lenient_double(text: Column) -> Column:
    """Text ignoring surrounding spaces as DOUBLE, or null unless it is plain number syntax.

    Infinite results (an exponent too large for a double) are null as well,
    so every non-null value is finite.
    """
    trimmed = F.trim(text)
    value = trimmed.try_cast("double")
    finite = F.abs(value) <= F.lit(1.7976931348623157e308)
    return F.when(F.regexp_like(trimmed, F.lit(NUMBER_PATTERN)) & finite, value)


def lenient_timestamp_ntz(text: Column) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a zone-less timestamp, else null.

    The parse is per row: no format is inferred from other rows, so the
    result never depends on row order. Impossible dates such as 2025-02-30
    and times such as 24:00:00 give null.
    """
    has_time = F.length(text) == 19

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    hour = F.when(has_time, part(12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, part(15, 2)).otherwise(F.lit(0))
    second = F.when(has_time, part(18, 2)).otherwise(F.lit(0))
    parsed = F.try_make_timestamp_ntz(
        years=part(1, 4),
        months=part(6, 2),
        days=part(9, 2),
        hours=hour,
        mins=minute,
        secs=second.cast("decimal(8,6)"),
    )
    real_time = (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(F.regexp_like(text, F.lit(DATE_PATTERN)) & real_time, parsed)
