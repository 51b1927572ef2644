"""CSV in and out: whole files on storage, and CSV text held one line per row.

``read_csv`` / ``write_csv`` wrap Spark's CSV data source with options that make
a write followed by a read return the same values (microsecond timestamps,
untrimmed text). ``parse_csv_lines`` parses CSV text that arrives as a table of
``(file, line number, line)`` rows, validates each line against a fixed schema
and splits it into accepted typed rows and quarantined lines with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_WRITE_OPTIONS = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Nulls are written as empty fields and empty text as "". Naming a null value that no text holds keeps them apart on reading.
_READ_OPTIONS = {
    "nullValue": "\u0000",
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = False) -> DataFrame:
    """Read headed CSV from any Hadoop path.

    Large files are split and read by many tasks. Quoted text with line breaks in
    it needs ``multi_line``, with which one task reads each file.

    With ``schema`` the columns are typed as given (no inference pass over the
    data); without it types are inferred, as a quick look at an unknown file.
    """
    reader = spark.read.options(**_READ_OPTIONS, multiLine=multi_line)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as headed CSV into folder ``path``, replacing what it held.

    ``single_file`` gives one part file: the rows are first brought into one
    partition with ``coalesce(1)``, which keeps a sorted table in order. Use it
    for summaries; large tables should keep ``single_file=False`` and write in
    parallel. Nulls are written as empty fields.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


# One CSV field: a double-quoted field ("" inside is an escaped quote) or an
# unquoted field without commas or quotes. Possessive quantifiers keep the
# regular expression engine linear on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_ANY_FIELDS = rf"^{_FIELD}(?:,{_FIELD})*+$"
_EACH_FIELD = rf",({_FIELD})"
_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NUMERIC_TYPES = {"int", "bigint", "smallint", "tinyint", "double", "float"}


def _strip_line_end(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def _unquote(raw: Column) -> Column:
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    return F.when(raw.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(raw)


def parse_csv_lines(
    lines: DataFrame,
    fields: Sequence[tuple[str, str]],
    file_col: str = "file_id",
    line_no_col: str = "line_no",
    text_col: str = "line",
    null_tokens: Sequence[str] = ("NA",),
    work: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Parse CSV files held as one row per physical line.

    Each ``file_col`` value is one file; its lines are ordered by ``line_no_col``.
    The first line is the header; a byte-order mark before it and a trailing
    carriage return on any line are ignored. The header, blank lines and
    repeats of the header are skipped. A data line is accepted when it splits
    into exactly ``len(fields)`` well-quoted fields and each numeric field is
    empty, one of ``null_tokens``, or a number of its type. Empty fields and
    null tokens in numeric columns become null; empty text becomes null and
    other text is kept exactly.

    Returns ``(accepted, quarantined)``: accepted rows are ``file_col,
    line_no_col`` and the typed fields; quarantined rows are ``file_col,
    line_no_col, text_col, reason``. With a folder ``work`` the lines are parsed
    and written there at once, and both tables read them from it; without one,
    each table parses the lines for itself when it is used.
    """
    names = [n for n, _ in fields]
    n_fields = len(fields)
    # The header of each file: one row per file, so the join below is keyed by
    # file and its build side shrinks to the number of files.
    headers = lines.groupBy(file_col).agg(
        F.min(line_no_col).alias("_first_line_no"),
        F.min_by(F.col(text_col), F.col(line_no_col)).alias("_header_raw"),
    )
    headers = headers.select(
        file_col,
        "_first_line_no",
        F.regexp_replace(_strip_line_end(F.col("_header_raw")), "^\ufeff", "").alias("_header"),
    )
    body = _strip_line_end(F.col(text_col))
    tagged = (
        lines.join(headers, file_col)
        .withColumn("_body", body)
        .where(
            (F.col(line_no_col) != F.col("_first_line_no"))
            & (F.trim(F.col("_body")) != "")
            & (F.col("_body") != F.col("_header"))
        )
    )
    # Staged projections: the split runs once per line, each field is unquoted
    # once, and only then typed and checked, so no expression is repeated.
    tagged = tagged.withColumn("_well_quoted", F.col("_body").rlike(_ANY_FIELDS))
    tagged = tagged.withColumn(
        "_fields",
        F.when(
            F.col("_well_quoted"),
            F.regexp_extract_all(F.concat(F.lit(","), F.col("_body")), F.lit(_EACH_FIELD), 1),
        ),
    )
    tagged = tagged.withColumns(
        {f"_v_{i}": _unquote(F.try_element_at(F.col("_fields"), F.lit(i + 1))) for i in range(n_fields)}
    ).withColumn("_n_fields", F.size(F.col("_fields")))

    typed: dict[str, Column] = {}
    bad_number: list[tuple[str, Column]] = []
    for i, (name, dtype) in enumerate(fields):
        v = F.col(f"_v_{i}")
        if dtype in _NUMERIC_TYPES:
            is_null = (v == "") | v.isin(list(null_tokens))
            pattern = _INT if dtype in {"int", "bigint", "smallint", "tinyint"} else _DECIMAL
            parsed = F.when(v.rlike(pattern), v.try_cast(dtype))
            typed[name] = F.when(~is_null, parsed).cast(dtype)
            bad_number.append((name, ~is_null & parsed.isNull()))
        else:
            typed[name] = F.when(v != "", v).cast(dtype)
    tagged = tagged.withColumns({f"_t_{i}": typed[name] for i, name in enumerate(names)})

    quote_count = F.length(F.col("_body")) - F.length(F.regexp_replace(F.col("_body"), '"', ""))
    reason = (
        F.when(~F.col("_well_quoted") & (quote_count % 2 == 1), F.lit("unclosed quote"))
        .when(~F.col("_well_quoted"), F.lit("bad quoting"))
        .when(
            F.col("_n_fields") != n_fields,
            F.concat(F.lit(f"expected {n_fields} fields, found "), F.col("_n_fields").cast("string")),
        )
    )
    for i, (name, dtype) in enumerate(fields):
        if dtype in _NUMERIC_TYPES:
            v = F.col(f"_v_{i}")
            reason = reason.when(~((v == "") | v.isin(list(null_tokens))) & F.col(f"_t_{i}").isNull(), F.lit(f"not a number: {name}"))
    tagged = tagged.withColumn("_reason", reason)
    # Emitting the parsed line through a generator keeps the accepted/quarantined
    # filters above it: predicates on generated columns are not pushed below,
    # so the parse is evaluated once per line instead of being inlined into them.
    parsed = tagged.select(
        F.inline(
            F.array(
                F.struct(
                    F.col(file_col).alias(file_col),
                    F.col(line_no_col).alias(line_no_col),
                    F.col(text_col).alias(text_col),
                    *[F.col(f"_t_{i}").alias(n) for i, n in enumerate(names)],
                    F.col("_reason").alias("reason"),
                )
            )
        )
    )
    if work:
        parsed.write.parquet(work)
        parsed = lines.sparkSession.read.parquet(work)
    accepted = parsed.where(F.col("reason").isNull()).select(file_col, line_no_col, *names)
    quarantined = parsed.where(F.col("reason").isNotNull()).select(file_col, line_no_col, text_col, "reason")
    return accepted, quarantined
