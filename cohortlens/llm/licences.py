"""Licence notices in documents, by the Dice coefficient of word pairs.

A text is reduced to its lower-case words, so line breaks and comment marks do
not matter. Every run of its words that could be a notice, wherever it starts
and ends, is compared with the templates in ``licence_texts``: twice the word
pairs in common, divided by the pairs of both. Only texts that hold enough of a
template's pairs are searched for it. Of runs that overlap, the one most like
its template counts. The version is the first number of one or two digits in the
passage, without a final zero ("2" for 2.0, "2.1" for 2.1), and null if it has none.

A null or empty text holds no notice, and a document without one has no row.
Rows that repeat an id count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.licence_texts import TEMPLATES

LEAST_DICE = 0.8


def with_word_pairs(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with ``plain``, the words of ``text`` between spaces, and ``pairs``, hashes of neighbouring ones in order.

    Letters and digits make words, case is ignored and digits are all alike, as
    the versions of a licence have one wording. Exploding an array of
    one keeps Spark from working out the words again wherever they are used.
    """
    plain = F.trim(F.regexp_replace(F.lower(F.col(text)), r"[^\p{L}\p{N}]+", " "))
    words = F.split(F.translate("plain", "123456789", "000000000"), " ")
    later = F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = F.transform(later, lambda word, i: F.xxhash64(F.get("words", i), word))
    rows = rows.withColumn("plain", F.explode(F.array(plain))).withColumn("words", F.explode(F.array(words)))
    return rows.withColumn("pairs", F.explode(F.array(pairs))).drop("words")


def runs_like(template: Column, pairs: Column, least_dice: float) -> Column:
    """The runs of ``pairs`` that are alike enough to ``template``: ``unlike`` (minus the Dice coefficient), ``shorter`` (minus the length), ``licence``, ``start`` and ``end``.

    A run begins and ends with a pair of the template, as others only make it less alike.
    """
    ratio = least_dice / (2 - least_dice)
    known, size = template["pairs"], F.size(template["pairs"])
    places = F.filter(F.transform(pairs, lambda pair, i: F.when(F.array_contains(known, pair), i)), lambda i: i.isNotNull())

    def run(start: Column, end: Column) -> Column:
        own = F.array_distinct(F.slice(pairs, start + 1, end - start + 1))
        dice = 2 * F.size(F.array_intersect(own, known)) / (F.size(own) + size)
        return F.struct((-dice).alias("unlike"), (start - end).alias("shorter"), template["licence"].alias("licence"), start.alias("start"), end.alias("end"))

    def runs_from(start: Column, at: Column, all_places: Column) -> Column:
        # A run has at least ``ratio`` of the template's pairs; repeated ones make it longer than its distinct pairs.
        near = F.filter(F.slice(all_places, at + 1, F.ceil(template["length"] / ratio).cast("int")), lambda end: end - start < template["length"] / ratio)
        return F.transform(F.filter(near, lambda end: end - start + 1 >= size * ratio), lambda end: run(start, end))

    # An array of one gives the places a name, so that they are found once.
    runs = F.transform(F.array(places), lambda found: F.flatten(F.transform(found, lambda start, at: runs_from(start, at, found))))
    return F.filter(F.flatten(runs), lambda r: r["unlike"] <= -least_dice)


def apart(runs: Column) -> Column:
    """The best of ``runs`` that do not overlap, the longest of equals."""
    none = F.filter(runs, lambda r: F.lit(False))
    meets = lambda taken, r: F.exists(taken, lambda t: (t["start"] <= r["end"]) & (r["start"] <= t["end"]))
    return F.aggregate(F.array_sort(runs), none, lambda taken, r: F.when(meets(taken, r), taken).otherwise(F.concat(taken, F.array(r))))


def version_in(words: Column) -> Column:
    """The version that a notice of these words names."""
    number = F.regexp_extract(F.array_join(words, " "), r"\b([0-9]{1,2}(?: [1-9][0-9]?)?)\b", 1)
    return F.nullif(F.translate(number, " ", "."), F.lit(""))


def find_notices(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    least_dice: float = LEAST_DICE,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """For each document, licence and ``version`` found in it: ``notices`` (how many passages) and the best ``dice``."""
    known = with_word_pairs(docs.sparkSession.createDataFrame(templates, "licence string, template string"), "template")
    known = known.select("licence", F.array_distinct("pairs").alias("pairs"), F.size("pairs").alias("length"))
    every = known.agg(F.array_distinct(F.flatten(F.collect_list("pairs")))).first()[0]
    known = known.agg(F.collect_list(F.struct("licence", "pairs", "length")).alias("templates"))

    ratio = least_dice / (2 - least_dice)
    texts = with_word_pairs(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text").select("id", "plain", "pairs")
    held = F.array_distinct(F.filter("pairs", lambda pair: pair.isin(every)))
    texts = texts.withColumn("held", F.explode(F.array(held))).where(F.size("held") > 0).crossJoin(F.broadcast(known))
    likely = F.filter("templates", lambda t: F.size(F.array_intersect("held", t["pairs"])) >= F.size(t["pairs"]) * ratio)
    texts = texts.select("id", "plain", "pairs", F.explode(F.array(likely)).alias("likely")).where(F.size("likely") > 0)
    runs = F.flatten(F.transform("likely", lambda t: runs_like(t, F.col("pairs"), least_dice)))
    found = texts.select("id", "plain", F.explode(F.array(runs)).alias("runs")).where(F.size("runs") > 0)
    found = found.select("id", "runs", F.explode(F.array(F.split("plain", " "))).alias("words"))
    # A run of pairs ends one word later than it says.
    passage = lambda r: F.slice("words", r["start"] + 1, r["end"] - r["start"] + 2)
    dated = F.transform(apart(F.col("runs")), lambda r: F.struct(r["licence"].alias("licence"), version_in(passage(r)).alias("version"), r["unlike"].alias("unlike")))
    found = found.select("id", F.explode(dated).alias("notice"))
    return (
        found.groupBy(F.col("id").alias(id_col), F.col("notice.licence").alias("licence"), F.col("notice.version").alias("version"))
        .agg(F.count("*").alias("notices"), F.max(-F.col("notice.unlike")).alias("dice"))
    )
