"""Patients over time: how their diagnosis changes and how long they stay free of disease."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.reshape import q

MICROS_PER_DAY = 86_400_000_000


def outcome_transitions(records: DataFrame, patient: str, record_id: str, exam_ts: str, grade: str) -> DataFrame:
    """Per patient with several exams, how the grade compares with that of the exam just before.

    Exams are ordered by time, ties by record id. Each but the first counts as a
    rise, a fall, a stay, or as unknown where either grade is missing. Rows without
    a patient are left out.
    """
    in_order = Window.partitionBy(q(patient)).orderBy(q(exam_ts), q(record_id))
    exams = records.where(q(patient).isNotNull()).select(
        q(patient), q(grade).alias("_now"), F.lag(q(grade)).over(in_order).alias("_last"), F.row_number().over(in_order).alias("_exam")
    )
    now, last = F.col("_now"), F.col("_last")
    return (
        exams.groupBy(q(patient))
        .agg(
            F.count(F.lit(1)).alias("exams"),
            F.count_if(now > last).alias("rises"),
            F.count_if(now < last).alias("falls"),
            F.count_if(now == last).alias("stays"),
            F.count_if((F.col("_exam") > 1) & (now.isNull() | last.isNull())).alias("unknown"),
        )
        .where("exams > 1")
    )


def time_to_event(records: DataFrame, patient: str, record_id: str, exam_ts: str, event: Column, group: str) -> DataFrame:
    """Per patient free of the event at the first exam: ``group`` at that exam, ``days`` followed and whether the ``event`` came.

    Follow-up ends with the first exam that shows the event, or else with the last
    exam. Days are whole days elapsed. One aggregate, so a patient with very many
    exams is reduced before the shuffle.
    """
    first = F.min_by(F.struct(q(group).alias("group"), event.alias("event")), F.struct(q(exam_ts), q(record_id)))
    seen = F.min(F.when(event, q(exam_ts)))
    patients = records.groupBy(q(patient)).agg(
        first.alias("_first"), F.min(q(exam_ts)).alias("_from"), F.coalesce(seen, F.max(q(exam_ts))).alias("_to"), seen.isNotNull().alias("event")
    )
    days = F.floor((F.unix_micros("_to") - F.unix_micros("_from")) / F.lit(MICROS_PER_DAY)).cast("int")
    return patients.where(~F.col("_first.event")).select(q(patient), F.col("_first.group").alias(group), days.alias("days"), "event")


def survival_curve(times: DataFrame, group: str, days: str = "days", event: str = "event") -> DataFrame:
    """The share of each group still free of the event after each day on which the event came to some.

    The product-limit estimate: on every such day the share shrinks by the events
    among those still followed. Patients are first counted per day, so the windows
    see one row a day, not one a patient.
    """
    per_day = times.groupBy(q(group), q(days).alias("day")).agg(F.count(F.lit(1)).alias("_left"), F.count_if(q(event)).alias("events"))
    later = Window.partitionBy(q(group)).orderBy(F.col("day").desc())
    with_events = per_day.withColumn("at_risk", F.sum("_left").over(later)).where("events > 0")
    so_far = Window.partitionBy(q(group)).orderBy("day")
    # All who are left having the event ends the curve at 0, where the logarithm would not exist.
    free = F.when(F.col("events") == F.col("at_risk"), F.lit(0.0)).otherwise(
        F.exp(F.sum(F.log1p(-F.col("events") / F.col("at_risk"))).over(so_far))
    )
    return with_events.select(q(group), "day", "at_risk", "events", free.alias("disease_free"))


def match_controls(people: DataFrame, record_id: str, case: str, strata: Sequence[str]) -> DataFrame:
    """Pairs of a case and a control that agree in ``strata``: ``case_id, control_id`` and the strata.

    Within a stratum both sides are put in the order of a hash of their record ids
    and paired by place, so nothing else about them matters. Whoever is over on the
    larger side is left out.
    """
    mixed = Window.partitionBy(*map(q, strata), q(case)).orderBy(F.xxhash64(q(record_id)), q(record_id))
    placed = people.withColumn("_place", F.row_number().over(mixed))
    cases = placed.where(q(case)).select(q(record_id).alias("case_id"), *map(q, strata), "_place")
    controls = placed.where(~q(case)).select(q(record_id).alias("control_id"), *map(q, strata), "_place")
    return cases.join(controls, [*strata, "_place"]).select("case_id", "control_id", *map(q, strata))
