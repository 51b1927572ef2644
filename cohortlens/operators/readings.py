"""Repeated readings of exams: agreement between readers, exams to read again, and devices that read differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import normalize_key, round_half_up
from cohortlens.functions.distributions import t_two_sided_p
from cohortlens.operators.reshape import q
from cohortlens.operators.stats import pooled_t, significance

#: Readers of one record that are compared in one task at a time.
READER_BLOCK = 500
#: Values of devices are kept in units of this, exactly.
UNITS = 10_000


def counted_readings(readings: DataFrame) -> DataFrame:
    """For each record and reader, the class of their latest usable reading: ``record_id, reader, class``.

    A reading is usable if it names a reader and a class that isn't blank. Both are
    taken without outer white space and in lower case.
    """
    usable = readings.select(
        "record_id", normalize_key(F.col("reader_code")).alias("reader"), normalize_key(F.col("restecg")).alias("class"), "read_at", "reading_id"
    ).where("reader is not null and class != ''")
    return usable.groupBy("record_id", "reader").agg(F.max_by("class", F.struct("read_at", "reading_id")).alias("class"))


def reader_pairs(counted: DataFrame, block: int = READER_BLOCK) -> DataFrame:
    """Every two readers of a record with their classes: ``reader_a, reader_b, class_a, class_b``.

    The readers of a record are dealt into blocks, and each two blocks meet under a
    key of their own. A record with very many readers is thus spread over many
    tasks; almost all records have one block.
    """
    readers = F.count(F.lit(1)).over(Window.partitionBy("record_id"))
    blocks = counted.withColumn("_blocks", F.ceil(readers / block).cast("int"))
    blocks = blocks.withColumn("_own", F.pmod(F.xxhash64("reader"), F.col("_blocks")).cast("int"))

    def side(name: str) -> DataFrame:
        return blocks.select(
            "record_id",
            F.col("reader").alias(f"reader_{name}"),
            F.col("class").alias(f"class_{name}"),
            F.col("_own").alias("_a" if name == "a" else "_b"),
            F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_b" if name == "a" else "_a"),
        )

    met = side("a").join(side("b"), ["record_id", "_a", "_b"]).where("reader_a < reader_b")
    return met.select("reader_a", "reader_b", "class_a", "class_b")


def reader_agreement(readings: DataFrame, scale: int = 6) -> DataFrame:
    """How often each two readers gave a record the same class, and Cohen's kappa.

    Kappa is worked out from whole counts: with n shared records, a of them agreed
    and s the products of both readers' counts summed over the classes, it is
    (a n - s) / (n² - s), and null if both gave one and the same class throughout.
    """
    counts = reader_pairs(counted_readings(readings)).groupBy("reader_a", "reader_b", "class_a", "class_b").agg(F.count(F.lit(1)).alias("n"))
    sides = F.array(
        F.struct(F.col("class_a").alias("class"), F.col("n").alias("a"), F.lit(0).cast("long").alias("b"), F.when(F.col("class_a") == F.col("class_b"), F.col("n")).alias("same")),
        F.struct(F.col("class_b").alias("class"), F.lit(0).cast("long").alias("a"), F.col("n").alias("b"), F.lit(None).cast("long").alias("same")),
    )
    classes = (
        counts.select("reader_a", "reader_b", F.inline(sides))
        .groupBy("reader_a", "reader_b", "class")
        .agg(*[F.sum(c).alias(c) for c in ("a", "b", "same")])
    )
    pairs = classes.groupBy("reader_a", "reader_b").agg(
        F.sum("a").alias("shared_records"), F.coalesce(F.sum("same"), F.lit(0)).alias("agreed_records"), F.sum(F.col("a") * F.col("b")).alias("_s")
    )
    n, s = F.col("shared_records"), F.col("_s")
    kappa = F.when(n * n != s, (F.col("agreed_records") * n - s) / (n * n - s))
    return pairs.select("reader_a", "reader_b", "shared_records", "agreed_records", round_half_up(kappa, scale).alias("kappa"))


def exams_to_reread(records: DataFrame, readings: DataFrame, record_id: str, filed: str) -> DataFrame:
    """Records whose filed class is not the one that most of their readers gave.

    A record needs two readers at least and more than half of them of one mind. A
    blank filed class counts as none, which differs from any.
    """
    votes = counted_readings(readings).groupBy("record_id", "class").agg(F.count(F.lit(1)).alias("n"))
    agreed = (
        votes.groupBy("record_id")
        .agg(F.max_by("class", "n").alias("readers_class"), F.sum("n").cast("int").alias("readers"), F.max("n").cast("int").alias("agreeing_readers"))
        .where("readers > 1 and 2 * agreeing_readers > readers")
    )
    own = records.select(q(record_id), F.nullif(normalize_key(q(filed)), F.lit("")).alias("filed_class"))
    joined = own.join(agreed, q(record_id) == F.col("record_id"))
    return joined.where("not filed_class <=> readers_class").select(q(record_id), "filed_class", "readers_class", "readers", "agreeing_readers")


def device_check(readings: DataFrame, alpha: float = 0.05, scale: int = 6) -> DataFrame:
    """For each device, a pooled t-test of its ST depression values against those of the site's other devices.

    Readings of a record on one device are one value, their mean to four decimals.
    What the others measured is the site's total less the device's own. The totals
    are sums of whole numbers, so nothing is lost in the subtraction.
    """
    usable = readings.select("site_code", normalize_key(F.col("device_code")).alias("device_code"), "record_id", "oldpeak").where(
        "device_code is not null and oldpeak is not null"
    )
    means = usable.groupBy("site_code", "device_code", "record_id").agg(round_half_up(F.avg("oldpeak"), 4).alias("_mean"))
    whole = "decimal(38,0)"
    value = F.round(F.col("_mean") * UNITS).cast(whole)
    own = means.groupBy("site_code", "device_code").agg(
        F.count(F.lit(1)).alias("n1"), F.sum(value).cast(whole).alias("s1"), F.sum((value * value).cast(whole)).cast(whole).alias("q1")
    )
    site = Window.partitionBy("site_code")
    both = own.withColumns({f"{c}0": (F.sum(f"{c}1").over(site) - F.col(f"{c}1")).cast("long" if c == "n" else whole) for c in "nsq"})

    def mean(g: int):
        return F.try_divide(F.col(f"s{g}").cast("double"), F.col(f"n{g}").cast("double")) / UNITS

    def variance(g: int):
        n = F.col(f"n{g}").cast(whole)
        spread = ((n * F.col(f"q{g}")).cast(whole) - (F.col(f"s{g}") * F.col(f"s{g}")).cast(whole)).cast("double")
        return F.coalesce(F.try_divide(spread, (n * (n - 1)).cast("double")) / UNITS**2, F.lit(0.0))

    t, dof = pooled_t(F.col("n0"), mean(0), variance(0), F.col("n1"), mean(1), variance(1))
    tested = both.withColumns({"_difference": mean(1) - mean(0), "_t": t, "_dof": dof})
    tested = tested.withColumn("_p", t_two_sided_p(F.col("_t"), F.col("_dof")))
    return tested.select(
        "site_code",
        "device_code",
        F.col("n1").alias("records"),
        F.col("n0").alias("other_records"),
        round_half_up(F.col("_difference"), scale).alias("mean_difference"),
        round_half_up(F.col("_t"), scale).alias("t_statistic"),
        round_half_up(F.col("_p"), scale).alias("p_value"),
        significance(F.col("_p"), alpha).alias("significant"),
    )
