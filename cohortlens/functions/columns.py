"""Row-level column expressions used by cleaning, derivation and reporting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

# A finite decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Text such as NaN, Infinity or n/a fails.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Leading or trailing white space, Unicode-aware (no-break spaces included).
OUTER_WHITESPACE = r"(?U)^\s+|\s+$"
MICROS_PER_DAY = 86_400_000_000


def round_half_up(col: Column, scale: int) -> Column:
    """Round half away from zero at ``scale`` decimals.

    Rounding first to nine places absorbs binary residue from summation order,
    so 2.675 reported by one partitioning and 2.67499999 by another agree.
    """
    return F.round(F.round(col, 9), scale)


def finite_number(col: Column, dtype: DataType | None = None) -> Column:
    """The value as a finite double, or null.

    Text is read with outer spaces (U+0020) ignored and must be a plain decimal
    number; ``NA``, ``n/a``, ``NaN``, ``Infinity`` and empty text give null. Numeric
    input is cast; NaN and infinities give null.
    """
    if dtype is not None and isinstance(dtype, NumericType):
        value = col.cast("double")
    else:
        text = F.trim(col.cast("string"))
        value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def parse_flag(col: Column, dtype: DataType | None = None) -> Column:
    """``TRUE`` / ``FALSE`` in any case to a boolean; anything else, untrimmed, to null."""
    if dtype is not None and isinstance(dtype, BooleanType):
        return col
    text = F.upper(col if isinstance(dtype, StringType) else col.cast("string"))
    return F.when(text == "TRUE", F.lit(True)).when(text == "FALSE", F.lit(False)).otherwise(
        F.lit(None).cast("boolean")
    )


def normalize_key(col: Column) -> Column:
    """Lower-case text with leading and trailing white space removed; null stays null."""
    return F.lower(F.regexp_replace(col, OUTER_WHITESPACE, ""))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def binarize(col: Column, above: float = 0, keep_null: bool = False) -> Column:
    """1 when ``col > above``, else 0. A null is 0 unless ``keep_null``."""
    flag = F.when(col > above, F.lit(1)).otherwise(F.lit(0))
    return F.when(col.isNotNull(), flag) if keep_null else flag


def band(
    col: Column,
    edges: Sequence[float],
    labels: Sequence[str],
    closed: str = "left",
    keep_null: bool = False,
) -> Column:
    """Label ``col`` by ``len(edges) + 1`` bands.

    ``closed="left"`` puts an edge into the band above it (``x < edge`` tests),
    ``closed="right"`` into the band below (``x <= edge``). A null falls into the
    last band unless ``keep_null``.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one label more than edges")
    expr = None
    for edge, label in zip(edges, labels):
        test = col < edge if closed == "left" else col <= edge
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    expr = expr.otherwise(F.lit(labels[-1])) if expr is not None else F.lit(labels[-1])
    return F.when(col.isNotNull(), expr) if keep_null else expr


def recode(col: Column, mapping: Iterable[tuple[object, str]], default: str, keep_null: bool = False) -> Column:
    """Map equal values to labels; anything else, null included, to ``default``."""
    expr = None
    for key, label in mapping:
        expr = F.when(col == key, F.lit(label)) if expr is None else expr.when(col == key, F.lit(label))
    expr = expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
    return F.when(col.isNotNull(), expr) if keep_null else expr


def rule_test(rule) -> Column:
    """Whether a row scores the points of ``rule``; null where its column is."""
    c = F.col(rule.column)
    if rule.op == "is_true":
        return c == F.lit(True)
    ops = {
        ">=": lambda: c >= rule.value,
        ">": lambda: c > rule.value,
        "<=": lambda: c <= rule.value,
        "<": lambda: c < rule.value,
        "==": lambda: c == rule.value,
    }
    if rule.op not in ops:
        raise ValueError(f"unknown rule operator {rule.op!r}")
    return ops[rule.op]()


def points_score(rules) -> Column:
    """Integer sum of each rule's points where its test holds; a null test scores 0."""
    terms = [F.when(rule_test(r), F.lit(int(r.points))).otherwise(F.lit(0)) for r in rules]
    if not terms:
        return F.lit(0)
    return reduce(lambda a, b: a + b, terms).cast("int")
