"""The three integrity rules of the quality gate as non-null boolean columns.

Each rule is false, never null, when an operand is missing, so that
``filter(bad)`` and ``filter(~bad)`` split a table into two parts that add
up to the whole. NaN counts as missing, as it does in the upstream feeds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schema import NUMERIC_COLUMNS, REQUIRED_COLUMNS, RULE_NAMES

# A stated total may differ from price x quantity by at most this much.
DEFAULT_TOLERANCE = 0.05


def number(name: str) -> Column:
    """A numeric column as DOUBLE with NaN turned into null."""
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


def expected_total(price: Column, quantity: Column) -> Column:
    """price x quantity rounded to cents, ties to even, all in double precision."""
    return F.rint(price * quantity * F.lit(100.0)) / F.lit(100.0)


def rule_required(columns: tuple[str, ...] = REQUIRED_COLUMNS) -> Column:
    """True when any required column is missing (null or NaN)."""
    missing = [number(c).isNull() if c in NUMERIC_COLUMNS else F.col(c).isNull() for c in columns]
    out = missing[0]
    for m in missing[1:]:
        out = out | m
    return out


def rule_positive() -> Column:
    """True when the unit price or the quantity is zero or negative."""
    return F.coalesce(number("valor_unitario") <= 0, F.lit(False)) | F.coalesce(
        number("quantidade") <= 0, F.lit(False)
    )


def rule_reconcile(tolerance: float = DEFAULT_TOLERANCE) -> Column:
    """True when the stated total is more than ``tolerance`` away from the expected total."""
    gap = F.abs(expected_total(number("valor_unitario"), number("quantidade")) - number("valor_total_transacao"))
    return F.coalesce(gap > F.lit(tolerance), F.lit(False))


def default_rules(tolerance: float = DEFAULT_TOLERANCE) -> dict[str, Column]:
    """The three sales rules, keyed by the names used in reports, in report order."""
    return {
        "required": rule_required(),
        "positive": rule_positive(),
        "reconcile": rule_reconcile(tolerance),
    }


def failed_rule_names(flags: Mapping[str, Column]) -> Column:
    """ARRAY<STRING> of the names whose flag is true, in mapping order; empty when none."""
    return F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()]))


def computed_total() -> Column:
    """``valor_calculado``: the expected total, null when price or quantity is missing."""
    return expected_total(number("valor_unitario"), number("quantidade"))


__all__ = [
    "DEFAULT_TOLERANCE",
    "RULE_NAMES",
    "computed_total",
    "default_rules",
    "expected_total",
    "failed_rule_names",
    "number",
    "rule_positive",
    "rule_reconcile",
    "rule_required",
]
