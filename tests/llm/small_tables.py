"""Small invented document tables for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n int, form string, id int, part string"


def written(spark, folder: str, texts: list[str | None], labels: list[tuple] = ()) -> str:
    """A folder with ``documents`` (columns that the operators use themselves included) and ``labels``."""
    langs = ("en", "de", None)
    rows = [(i, t, langs[i % 3], "s", 0, 1, "x", 2, "y") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder
