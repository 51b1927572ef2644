"""Profiling of the raw table: shape, missing values, numeric summaries, value lists.

These run before cleaning and return long-form tables (a row per column or per
column and value). Each is a single aggregate over one scan; per-column results
are reshaped from the one aggregated row, never computed by per-column scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, NumericType, StringType, StructField, StructType

from cohortlens.functions.columns import finite_number, normalize_key, round_half_up
from cohortlens.operators.reshape import long_form, q, rows_from_struct_array


def table_shape(df: DataFrame) -> DataFrame:
    """A row per column: name, 1-based position, Spark SQL type, row and column counts.

    The row count is one aggregate; the column list comes from the schema and
    has one row per column, so it is broadcast to the one-row count.
    """
    spark = df.sparkSession
    schema = StructType(
        [
            StructField("column_name", StringType(), False),
            StructField("position", IntegerType(), False),
            StructField("data_type", StringType(), False),
        ]
    )
    columns = spark.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)], schema
    )
    count = df.agg(F.count(F.lit(1)).alias("row_count"))
    return columns.crossJoin(F.broadcast(count)).select(
        "column_name", "position", "data_type", "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def _missing_test(df: DataFrame, c: str, tokens: Sequence[str]) -> Column:
    dtype = df.schema[c].dataType
    test = q(c).isNull()
    if isinstance(dtype, StringType) and tokens:
        test = test | q(c).isin(list(tokens))
    return test


def _per_column(df: DataFrame, exprs: dict[str, Column], value_name: str) -> DataFrame:
    wide = df.agg(*[e.alias(f"v{i}") for i, e in enumerate(exprs.values())])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"v{i}").alias(value_name)) for i, c in enumerate(exprs)
    ]
    return rows_from_struct_array(wide, structs)


def missing_counts(df: DataFrame, tokens: Sequence[str] = ("", "NA")) -> DataFrame:
    """Per column, rows that are null or whose text is exactly one of ``tokens``.

    Matching is exact (no trimming, case-sensitive); numbers and timestamps
    count only when null.
    """
    exprs = {c: F.count_if(_missing_test(df, c, tokens)) for c in df.columns}
    return _per_column(df, exprs, "missing_count")


def missing_percent(df: DataFrame, tokens: Sequence[str] = ("",), scale: int = 2) -> DataFrame:
    """Per column, null or ``tokens`` rows as a percentage of all rows; null without rows."""
    total = F.count(F.lit(1))
    exprs = {
        c: round_half_up(F.try_divide(F.count_if(_missing_test(df, c, tokens)) * 100.0, total), scale)
        for c in df.columns
    }
    return _per_column(df, exprs, "missing_pct")


def numeric_summary(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: non-null count, mean, sample standard deviation, min, max.

    Values are doubles and unrounded. By default every numeric column is summarised;
    text holding numbers is not.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    aggs = []
    for i, c in enumerate(cols):
        x = q(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    if not aggs:
        schema = "column_name string, non_null bigint, mean double, stddev double, min double, max double"
        return df.sparkSession.createDataFrame([], schema)
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("non_null"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return rows_from_struct_array(wide, structs)


def top_values(df: DataFrame, cols: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each column with their counts; null is a value.

    Ties are broken by value ascending (code-point order), null last. The window
    ranks already aggregated counts, one partition per column.
    """
    cols = [c for c in cols if c in df.columns]
    counts = long_form(df, cols).groupBy("variable", "category").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("variable").orderBy(F.col("count").desc(), F.col("category").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("variable", "rank", "category", "count")


def category_spellings(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every stored spelling of each value, with its canonical form and how many variants share it.

    The canonical form drops outer white space and lower-cases; nulls are not listed.
    """
    counts = (
        long_form(df, cols, value="spelling")
        .where(F.col("spelling").isNotNull())
        .groupBy("variable", "spelling")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", normalize_key(F.col("spelling")))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("variable", "canonical")).cast("int")
    return counts.select("variable", "spelling", "canonical", "rows", variants.alias("variants"))


def unparsable_tests(df: DataFrame, number_cols: Sequence[str], flag_cols: Sequence[str]) -> dict[str, Column]:
    """For each column, whether a value is present that cleaning turns into null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    tests = {}
    for c in number_cols:
        raw = q(c).cast("string")
        tests[c] = raw.isNotNull() & (raw != "") & finite_number(q(c), types[c]).isNull()
    for c in flag_cols:
        raw = q(c).cast("string")
        tests[c] = raw.isNotNull() & ~F.upper(raw).isin("TRUE", "FALSE")
    return tests


def unparsable_values(df: DataFrame, number_cols: Sequence[str], flag_cols: Sequence[str]) -> DataFrame:
    """Present values that cleaning turns into null, with their row counts.

    A number column lists values that are neither null, empty, nor a finite
    decimal once outer spaces are removed; a flag column lists values that are
    not ``TRUE`` / ``FALSE`` after upper-casing (without trimming).
    """
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.when(bad, q(c).cast("string")).alias("raw_value"))
        for c, bad in unparsable_tests(df, number_cols, flag_cols).items()
    ]
    pairs = rows_from_struct_array(df, structs).where(F.col("raw_value").isNotNull())
    return pairs.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def missing_by_group(
    df: DataFrame,
    group: str,
    cols: Sequence[str],
    zero_cols: Sequence[str] = (),
    zero_text_cols: Sequence[str] = (),
    scale: int = 2,
) -> DataFrame:
    """Per group and column: rows, missing rows and their percentage.

    Missing is null or empty text; also zero in ``zero_cols`` and the text
    ``'0'`` in ``zero_text_cols``. One grouped aggregate, then reshaped.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        test = _missing_test(df, c, ("",))
        if c in zero_cols:
            test = test | (q(c) == 0)
        if c in zero_text_cols:
            test = test | (q(c).cast("string") == "0")
        aggs.append(F.count_if(test).alias(f"miss_{i}"))
    wide = df.groupBy(q(group)).agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("rows").alias("rows"),
            F.col(f"miss_{i}").alias("missing"),
            round_half_up(F.col(f"miss_{i}") * 100.0 / F.col("rows"), scale).alias("missing_pct"),
        )
        for i, c in enumerate(cols)
    ]
    return rows_from_struct_array(wide, structs, keys=[group])


__all__ = [
    "category_spellings",
    "missing_by_group",
    "missing_counts",
    "missing_percent",
    "numeric_summary",
    "table_shape",
    "top_values",
    "unparsable_tests",
    "unparsable_values",
]

