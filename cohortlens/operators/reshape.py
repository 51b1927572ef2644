"""Reshaping helpers shared by the operators: wide-to-long and null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """A column reference that tolerates spaces and dots in the name."""
    return F.col(f"`{name}`")


def long_form(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = (),
    variable: str = "variable",
    value: str = "category",
    value_type: str = "string",
) -> DataFrame:
    """One row per input row and column in ``cols``: ``keys..., variable, value``.

    Values are cast to ``value_type`` first; nulls are kept. Each input row is
    turned into one row per column by a generator (``inline``), so the table is
    scanned once, not once per column as a union of selects would; names with
    spaces or dots are taken as they are.
    """
    structs = [
        F.struct(F.lit(c).alias(variable), q(c).cast(value_type).alias(value)) for c in cols
    ]
    return df.select(*[q(k) for k in keys], F.inline(F.array(*structs)))


def rows_from_struct_array(df: DataFrame, structs: Sequence[Column], keys: Sequence[str] = ()) -> DataFrame:
    """Turn each input row into ``len(structs)`` rows via ``inline(array(...))``."""
    return df.select(*[q(k) for k in keys], F.inline(F.array(*structs)))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null, keeping one copy of each key."""
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, F.lit(True), how)
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = q(k).eqNullSafe(F.col(f"`__r_{k}`"))
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    key_cols = []
    for k in keys:
        if how in ("right", "right_outer"):
            key_cols.append(F.col(f"`__r_{k}`").alias(k))
        elif how in ("full", "full_outer", "outer"):
            key_cols.append(F.coalesce(q(k), F.col(f"`__r_{k}`")).alias(k))
        else:
            key_cols.append(q(k))
    rest = [c for c in joined.columns if c not in keys and not c.startswith("__r_")]
    return joined.select(*key_cols, *[q(c) for c in rest])
