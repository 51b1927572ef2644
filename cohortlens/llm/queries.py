"""The operators of this subpackage applied to a folder of tables, one function for each."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import byte_bpe, fill_in_middle, language_id, personal_data, token_files
from cohortlens.llm.checksums import ids_crc32, ids_sha256
from cohortlens.llm.exact_dedup import mark_duplicates
from cohortlens.llm.filter_audit import audit_filters
from cohortlens.llm.jaccard_join import near_duplicate_groups
from cohortlens.llm.licences import find_notices
from cohortlens.llm.pitman_yor import score_texts
from cohortlens.llm.repeats import remove_repeats
from cohortlens.llm.source_mix import mix_report
from cohortlens.llm.vector_dedup import link_vectors
from cohortlens.sources.tables import new_run_dir, read_table


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one's text, and which row of each group stays."""
    return mark_duplicates(read_table(spark, root, "documents"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of all documents and read back each one's place, size and checksum."""
    path = new_run_dir(spark, "token-files")
    definition = Path(token_files.default_tokenizer_path()).read_text(encoding="utf-8")
    token_files.write_tokens(read_table(spark, root, "documents"), path, definition, end_id=1)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document as byte-level BPE ids and back: number of ids, checksums of the ids and of the decoded bytes."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    tokens = byte_bpe.encode(read_table(spark, root, "documents"), ranks, ["doc_id"])
    tokens = tokens.withColumns({"n_tokens": F.size("ids").cast("long"), "ids_sha256": ids_sha256("ids")})
    decoded = byte_bpe.decode(tokens, ranks, ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The words taken from each document when sources are mixed by weights 5, 2 and 1, at most three times over."""
    return mix_report(read_table(spark, root, "documents"), [5.0, 2.0, 1.0])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from two thirds of those that have a label."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    model = language_id.learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predict("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more to another one: their links and groups."""
    return link_vectors(read_table(spark, root, "embeddings"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a character model learned from six sevenths of them."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    scored = score_texts(docs, ~held_out)
    return scored.select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents of which four fifths of all five-word shingles are shared, as groups."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that also start elsewhere."""
    removed = remove_repeats(read_table(spark, root, "documents"))
    cut = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return removed.select(
        "doc_id", "n_bytes", cut.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Which licences the documents name, how often, and how closely the best notice follows the known wording."""
    return find_notices(read_table(spark, root, "documents"))


def filter_overlap(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in every order of applying them."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: how much of each kind patterns find, and where all of it lies.

    The numbers and ``base_sha256`` cover what the patterns find; ``spans`` also lists what the field adds.
    """
    docs = read_table(spark, root, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def fill_in_middle_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training and put back: its form and both checksums."""
    made = fill_in_middle.arrange(read_table(spark, root, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.put_back("output", "form"), 256).alias("restored_sha256"),
    )
