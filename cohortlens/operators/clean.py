"""Cleaning: typed, imputed columns from the raw table, one row out per row in.

Every step is a projection that keeps the row count, the column order and any
column it was not asked to touch. The only aggregate is the imputation means:
one row, computed in one pass, and cross-joined back as a broadcast. Its size
is fixed at one row whatever the table size, so the broadcast is safe at any
scale, and the plan stays lazy (no value is collected to the driver).

Raw text is never cast with a plain ``cast``: under ANSI mode a dirty value
would fail the job, so text goes through pattern checks and ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import finite_number, parse_flag, round_half_up
from cohortlens.study import HEART_STUDY, Study


def _replace(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    """Replace columns in place, keeping the column order."""
    return df.select(*[new[c].alias(c) if c in new else F.col(c) for c in df.columns])


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _present(df: DataFrame, cols: Sequence[str]) -> list[str]:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in table: {missing}")
    return list(cols)


def parse_booleans(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``TRUE`` / ``FALSE`` in any case become booleans; anything else becomes null.

    Values are not trimmed, so ``' TRUE'``, ``yes`` and ``1`` are null.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return _replace(df, {c: parse_flag(_q(c), types[c]) for c in _present(df, cols)})


def zero_as_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Measures where zero means "not measured": to double, with zero and junk as null.

    Text is read as a finite decimal number with outer spaces ignored, so
    ``' 245'`` and ``'245.0'`` are 245.0 while ``NA``, ``n/a`` and ``NaN`` are null.
    Zero is tested after the conversion, so ``'0.5'`` is kept.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    new = {}
    for c in _present(df, cols):
        v = finite_number(_q(c), types[c])
        new[c] = F.when(v != 0.0, v)
    return _replace(df, new)


def cast_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Measures where zero is a real value: to double, zero kept, junk as null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return _replace(df, {c: finite_number(_q(c), types[c]) for c in _present(df, cols)})


def trim_categories(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces (U+0020 only) from text; case is kept."""
    return _replace(df, {c: F.trim(_q(c).cast("string")) for c in _present(df, cols)})


def imputation_means(df: DataFrame, cols: Sequence[str], scale: int = 1) -> DataFrame:
    """One row: the mean of each column's non-null values, rounded half-up to ``scale``.

    A column without values has a null mean. Computed by one partial/final
    aggregate, so only one small row per task crosses the shuffle.
    """
    return df.agg(*[round_half_up(F.avg(_q(c)), scale).alias(c) for c in _present(df, cols)])


def impute_mean(df: DataFrame, cols: Sequence[str], means: DataFrame | None = None, scale: int = 1) -> DataFrame:
    """Replace nulls in ``cols`` with their means (``imputation_means`` unless given).

    ``means`` must be a one-row table with a column per name in ``cols``; it is
    broadcast, which is safe because it has exactly one row.
    """
    cols = _present(df, cols)
    if means is None:
        means = imputation_means(df, cols, scale)
    renamed = means.select(*[_q(c).alias(f"__mean_{i}") for i, c in enumerate(cols)])
    joined = df.crossJoin(F.broadcast(renamed))
    out = joined.select(
        *[
            F.coalesce(_q(c), F.col(f"__mean_{cols.index(c)}")).alias(c) if c in cols else _q(c)
            for c in df.columns
        ]
    )
    return out


def fill_category(df: DataFrame, cols: Sequence[str], value: str = "unknown") -> DataFrame:
    """Null or empty text becomes ``value``; other text, such as ``'?'``, is kept."""
    return _replace(df, {c: F.coalesce(F.nullif(_q(c), F.lit("")), F.lit(value)) for c in _present(df, cols)})


def fill_sentinel(df: DataFrame, cols: Sequence[str], value: float = -1.0) -> DataFrame:
    """A null becomes the sentinel ``value``."""
    return _replace(df, {c: F.coalesce(_q(c), F.lit(value)) for c in _present(df, cols)})


def clean(df: DataFrame, study: Study = HEART_STUDY, means: DataFrame | None = None) -> DataFrame:
    """All cleaning steps in order; keeps row count, column order and other columns.

    Flags are parsed, zero-as-missing measures and the other measures cast,
    categories trimmed, the four measures imputed with their rounded global
    means, empty classes filled with ``unknown`` and a missing vessel count set
    to the sentinel.
    """
    out = (
        df.transform(parse_booleans, study.flag_columns)
        .transform(zero_as_null, study.zero_missing_columns)
        .transform(cast_numeric, study.zero_valid_columns)
        .transform(trim_categories, study.category_columns)
    )
    out = impute_mean(out, study.impute_columns, means=means, scale=study.impute_scale)
    out = fill_category(out, study.unknown_fill_columns, study.unknown_label)
    return fill_sentinel(out, study.sentinel_columns, study.sentinel_value)


def typed_for_imputation(df: DataFrame, study: Study = HEART_STUDY) -> DataFrame:
    """The raw table with the measures converted as cleaning converts them, before imputation."""
    return df.transform(zero_as_null, study.zero_missing_columns).transform(cast_numeric, study.zero_valid_columns)
