"""Validation of uploaded files against what their senders declared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.reshape import q


def content_fingerprints(lines: DataFrame, file_col: str, line_no_col: str, text_col: str) -> DataFrame:
    """Per file: line count and two independent order-free sums of 64-bit line hashes.

    Two files get the same fingerprint when their sets of ``(line number, text)``
    are equal; line numbers are part of each hash, so this compares the full
    ordered content. Sums are taken as decimals so they never overflow. The
    aggregate is partial per task, so a huge file or many copies of one file
    cost no more than any other.
    """
    h1 = F.xxhash64(q(line_no_col), q(text_col)).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), q(text_col), q(line_no_col)).cast("decimal(38,0)")
    return lines.groupBy(q(file_col)).agg(
        F.count(F.lit(1)).alias("_fp_n"), F.sum(h1).alias("_fp_a"), F.sum(h2).alias("_fp_b")
    )


def manifest_check(
    files: DataFrame,
    lines: DataFrame,
    accepted: DataFrame,
    quarantined: DataFrame,
    file_col: str = "file_id",
    line_no_col: str = "line_no",
    text_col: str = "line",
    declared_col: str = "declared_rows",
    order_col: str = "uploaded_at",
) -> DataFrame:
    """One row per file: parsed and rejected line counts, declared-count status, first identical file.

    ``status`` is ``undeclared`` without a declared count, ``ok`` when it equals
    the parsed rows, else ``mismatch``. ``duplicate_of`` names the first file in
    (upload time, id) order with the same content, when that is another file.
    """
    parsed = accepted.groupBy(q(file_col)).agg(F.count(F.lit(1)).alias("parsed_rows"))
    rejected = quarantined.groupBy(q(file_col)).agg(F.count(F.lit(1)).alias("rejected_lines"))
    fps = content_fingerprints(lines, file_col, line_no_col, text_col)
    base = (
        files.join(parsed, file_col, "left")
        .join(rejected, file_col, "left")
        .join(fps, file_col, "left")
        .select(
            "*",
            F.coalesce(F.col("_fp_n"), F.lit(0)).alias("_n"),
            F.coalesce(F.col("_fp_a"), F.lit(0).cast("decimal(38,0)")).alias("_a"),
            F.coalesce(F.col("_fp_b"), F.lit(0).cast("decimal(38,0)")).alias("_b"),
        )
    )
    firsts = base.groupBy("_n", "_a", "_b").agg(
        F.min_by(q(file_col), F.struct(q(order_col), q(file_col))).alias("_first")
    )
    out = base.join(firsts, ["_n", "_a", "_b"])
    declared = q(declared_col)
    parsed_rows = F.coalesce(F.col("parsed_rows"), F.lit(0)).cast("bigint")
    return out.select(
        q(file_col),
        "site_code",
        declared.alias(declared_col),
        parsed_rows.alias("parsed_rows"),
        F.coalesce(F.col("rejected_lines"), F.lit(0)).cast("bigint").alias("rejected_lines"),
        F.when(declared.isNull(), "undeclared").when(declared == parsed_rows, "ok").otherwise("mismatch").alias("status"),
        F.when(F.col("_first") != q(file_col), F.col("_first")).alias("duplicate_of"),
    )
