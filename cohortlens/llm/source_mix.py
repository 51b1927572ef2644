"""Mixing sources to target weights with Pareto order sampling.

Each source gets a share of the mix by its weight, measured in words, up to a
number of repeats of what it holds; what a source cannot use is shared out
again by weight. A source whose target is more than its size has all its
documents taken whole as often as that fits. The rest of its target is filled
by a sample without replacement: a document draws random odds, divides them by
its inclusion odds, and the smallest quotients are taken until the words are
reached. The last gap goes to the document that closes it best. Draws follow
from the document's id and a seed, so a rerun takes the same documents.

A null text has no words and is never missed; null is a source of its own, last
in order. Rows that repeat an id are taken together. An empty table gives an
empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
#: Steps into which the order of a source is cut to find where its sample ends.
STEPS = 1 << 16


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(rows: DataFrame, weights: list[float], max_repeats: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words for each source of ``rows`` (source, size).

    Sources take the weights in turn, by code point. With targets of
    ``level * weight`` up to ``max_repeats`` times the size, the level is the
    largest one that the sources it leaves uncapped can all use.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")).cast("double")
    ).withColumn("most", (F.col("source_size") * max_repeats).cast("double"))
    by_cap = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = left / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))).over(whole))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def _order(odds: Column, preference: Column, id_col: str, seed: int) -> Column:
    """Random odds divided by inclusion odds, brought into the range from 0 to 1."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    quotient = draw / (1 - draw) / (odds * preference)
    return quotient / (1 + quotient)


def plan_mix(rows: DataFrame, weights: list[float], max_repeats: int, seed: int) -> DataFrame:
    """What each source gives to the mix, for ``rows`` (source, id, size, preference).

    Beside its target a source has ``copies``, how often all its documents are
    taken whole, the place in its order where the sample ends, and the id that
    closes the gap. ``copies_of`` applies it to a document.
    """
    targets = source_targets(rows, weights, max_repeats)
    share = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    targets = targets.withColumn("copies", F.floor(share)).withColumn("part", share - F.col("copies"))
    targets = staged(targets.withColumn("sample", F.col("target") - F.col("copies") * F.col("source_size")), "mix-targets")
    drawn = _with_plan(rows, targets).where("part > 0").withColumn("place", _place(seed)).withColumn("step", F.floor(F.col("place") * STEPS))

    in_order = Window.partitionBy("source").orderBy("step")
    steps = drawn.groupBy("source", "step").agg(F.sum("size").alias("words"), F.first("sample").alias("sample"))
    last = (
        steps.withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        .where("before <= sample")
        .groupBy("source")
        .agg(F.max("step").alias("last_step"), F.max("before").alias("before"))
    )
    last = staged(last, "mix-last-steps")
    at_end = _with_plan(drawn, last).where("step = last_step")
    within = Window.partitionBy("source").orderBy("place", "id")
    ends = (
        at_end.withColumn("words", F.col("before") + F.sum("size").over(within))
        .where("words <= sample")
        .groupBy("source")
        .agg(F.max(F.struct("place", "id")).alias("end"), F.max("words").alias("words"))
    )
    ends = staged(
        _with_plan(last, ends).select("source", "last_step", "end", F.coalesce("words", "before").alias("words")), "mix-ends"
    )
    gap = F.col("sample") - F.col("words")
    closing = (
        _with_plan(drawn, ends)
        .where(~_sampled())
        .withColumn("miss", F.abs(gap - F.col("size")))
        .where(F.col("miss") < gap)
        .groupBy("source")
        .agg(F.min(F.struct("miss", "place", "id"))["id"].alias("closing"))
    )
    return staged(_with_plan(_with_plan(targets, ends.drop("words")), closing), "mix-plan")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``plan`` has for their source, where null is a source too."""
    plan = plan.withColumnRenamed("source", "_source")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _place(seed: int) -> Column:
    return _order(F.col("part") / (1 - F.col("part")), F.col("preference"), "id", seed)


def _sampled() -> Column:
    step = F.floor(F.col("place") * STEPS)
    return (step < F.col("last_step")) | ((step == F.col("last_step")) & F.coalesce(F.struct("place", "id") <= F.col("end"), F.lit(False)))


def copies_of(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``rows`` (source, id, size, preference and others) with ``taken_copies`` and the source's size and target."""
    extra = F.coalesce((F.col("part") > 0) & (_sampled() | F.coalesce(F.col("id") == F.col("closing"), F.lit(False))), F.lit(False))
    return (
        _with_plan(rows, plan)
        .withColumn("place", _place(seed))
        .withColumn("taken_copies", F.col("copies") + extra.cast("long"))
        .drop("place", "part", "sample", "copies", "last_step", "end", "closing")
    )


def sized(docs: DataFrame, text_col: str, source_col: str, id_col: str) -> DataFrame:
    """(source, id, size, preference) of ``docs``; longer documents are preferred, by the logarithm of their words."""
    return docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("id"), word_count(text_col).alias("size")).withColumn(
        "preference", F.log2(F.col("size") + 2)
    )


def mix(docs: DataFrame, weights: list[float], max_repeats: int = 3, seed: int = 17, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """The rows of the mix, each as often as it is taken, with the columns of ``docs``."""
    plan = plan_mix(staged(sized(docs, text_col, source_col, id_col), "mix-sizes"), weights, max_repeats, seed)
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source_col).alias("source"), F.col(id_col).alias("id"), word_count(text_col).alias("size")
    ).withColumn("preference", F.log2(F.col("size") + 2))
    taken = copies_of(rows, plan, seed).where("taken_copies > 0")
    return taken.select(F.explode(F.array_repeat("row", F.col("taken_copies").cast("int"))).alias("row")).select("row.*")


def mix_report(docs: DataFrame, weights: list[float], max_repeats: int = 3, seed: int = 17, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """For each document its size, its source's size and target, and the words the mix takes from it."""
    rows = staged(sized(docs, text_col, source_col, id_col), "mix-sizes")
    taken = copies_of(rows, plan_mix(rows, weights, max_repeats, seed), seed)
    return taken.select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("taken_copies") * F.col("size")).alias("taken")
    )
