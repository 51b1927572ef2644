"""Record state: the current row per record id, and upserts from a change feed.

The latest row per id is the first of a window, which Spark cuts to one row per
id in each task before the shuffle. A change
feed is first reduced to its latest change per id before it meets the
record table, so the join is between one row per id on each side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.reshape import q

CHANGE_OPS = ("insert", "update", "delete")


def row_fingerprint(cols: Sequence[str], seed: str = "") -> Column:
    """A 64-bit hash of a row. The hash function skips nulls, so their places are hashed as well."""
    return F.xxhash64(F.lit(seed), F.array(*[q(c).isNull() for c in cols]), *[q(c) for c in cols])


def latest_per_key(df: DataFrame, key: str, order: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, whole and unchanged.

    Exact repeats collapse. Rows that share a key and its greatest ``order`` are
    resolved by a hash of the row, so the same input always keeps the same row.
    ``columns`` limits the row to the columns a caller needs (key and order are
    always kept), so wide text columns are not shuffled; the same row is kept
    whatever they are.
    """
    keep = df.columns if columns is None else [key, order] + [c for c in columns if c not in (key, order)]
    # Spark keeps one row per key in each task before it shuffles them.
    newest = Window.partitionBy(q(key)).orderBy(q(order).desc(), F.col("_tie").desc())
    ranked = df.select(*[q(c) for c in keep], row_fingerprint(df.columns).alias("_tie"))
    return ranked.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").select(*[q(c) for c in keep])


def latest_changes(changes: DataFrame, key: str, change_id: str, op: str, ops: Sequence[str] = CHANGE_OPS) -> DataFrame:
    """Per ``key``, the change with the largest ``change_id`` among recognised ``ops``."""
    cols = changes.columns
    valid = changes.where(q(op).isin(list(ops)))
    latest = valid.groupBy(q(key)).agg(F.max_by(F.struct(*[q(c) for c in cols]), q(change_id)).alias("_c"))
    return latest.select(*[F.col("_c").getField(c).alias(c) for c in cols])


def record_state(current: DataFrame, image_cols: Sequence[str], key: str, updated_from: str) -> DataFrame:
    """The starting state of a record table: image columns, ``updated_at`` from
    ``updated_from``, no change applied yet and nothing deleted."""
    return current.select(
        *[q(c) for c in image_cols],
        q(updated_from).alias("updated_at"),
        F.lit(None).cast("bigint").alias("last_change_id"),
        F.lit(False).alias("is_deleted"),
    )


def apply_changes(
    state: DataFrame,
    changes: DataFrame,
    key: str,
    image_cols: Sequence[str],
    change_key: str = "record_id",
    change_id: str = "change_id",
    changed_at: str = "changed_at",
    op: str = "op",
    cleared_cols: Sequence[str] = ("comment",),
) -> DataFrame:
    """Upsert a change feed into a record state table; returns the new state.

    Per record, only the change with the largest id counts, and only if it is
    newer than the change the state already holds: an insert or update
    replaces the image (``cleared_cols`` become null), a delete marks the
    record deleted. The result does not depend on how the feed is split into
    batches or on the order the batches arrive, and applying a feed twice
    changes nothing. Deleted records are kept as markers (``is_deleted``) so a
    late, older change cannot bring them back; ``current_records`` drops them.
    """
    latest = latest_changes(changes, change_key, change_id, op).withColumnRenamed(change_key, key)
    ch_cols = {c: f"_ch_{c}" for c in latest.columns}
    latest = latest.select(*[q(c).alias(a) for c, a in ch_cols.items()])
    joined = state.join(latest, state[key] == latest[ch_cols[key]], "full_outer")
    newer = F.col(ch_cols[change_id]).isNotNull() & (
        F.col("last_change_id").isNull() | (F.col(ch_cols[change_id]) > F.col("last_change_id"))
    )
    is_delete = F.col(ch_cols[op]) == "delete"
    out = []
    for c in image_cols:
        if c == key:
            value = F.coalesce(q(key), F.col(ch_cols[key]))
        elif c in cleared_cols:
            value = F.lit(None).cast(state.schema[c].dataType)
        elif c in ch_cols:
            value = F.col(ch_cols[c])
        else:
            value = F.lit(None).cast(state.schema[c].dataType)
        out.append(F.when(newer, value).otherwise(q(c)).alias(c) if c != key else value.alias(c))
    out += [
        F.when(newer, F.col(ch_cols[changed_at])).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(newer, F.col(ch_cols[change_id])).otherwise(F.col("last_change_id")).alias("last_change_id"),
        F.when(newer, is_delete).otherwise(F.col("is_deleted")).alias("is_deleted"),
    ]
    return joined.select(*out)


def current_records(state: DataFrame) -> DataFrame:
    """Live records of a state table: deleted markers removed."""
    return state.where(~F.col("is_deleted")).drop("is_deleted")


def record_history(
    deliveries: DataFrame,
    changes: DataFrame,
    key: str,
    arrived_at: str,
    image_cols: Sequence[str],
    change_key: str = "record_id",
    change_id: str = "change_id",
    changed_at: str = "changed_at",
    op: str = "op",
) -> DataFrame:
    """Every state of each record with the time it was in force.

    A record's entries are its deliveries by arrival, one for each arrival time, and
    then its changes by id. An entry takes effect at the latest time among it and
    those before, so time never runs backwards, and ends when the next one does. A
    delete ends a state and starts none. Columns a change doesn't carry are null.
    """
    first = Window.partitionBy(q(key), q(arrived_at)).orderBy(F.col("_tie").desc())
    delivered = deliveries.withColumn("_tie", row_fingerprint(deliveries.columns)).withColumn("_copy", F.row_number().over(first)).where("_copy = 1")
    entries = delivered.select(
        *map(q, image_cols), F.lit(None).cast("bigint").alias("change_id"), q(arrived_at).alias("_at"), F.lit(False).alias("_deleted")
    )
    images = [
        q(change_key).alias(key) if c == key else q(c) if c in changes.columns else F.lit(None).cast(deliveries.schema[c].dataType).alias(c)
        for c in image_cols
    ]
    changed = changes.where(q(op).isin(*CHANGE_OPS)).select(
        *images, q(change_id).alias("change_id"), q(changed_at).alias("_at"), (q(op) == "delete").alias("_deleted")
    )
    # Deliveries have no change id and so come first.
    in_order = Window.partitionBy(q(key)).orderBy(F.col("change_id").asc_nulls_first(), "_at")
    dated = entries.unionByName(changed).withColumns(
        {"valid_from": F.max("_at").over(in_order), "version": F.count_if(~F.col("_deleted")).over(in_order).cast("int")}
    )
    dated = dated.withColumn("valid_to", F.lead("valid_from").over(in_order))
    rest = [q(c) for c in image_cols if c != key]
    return dated.where(~F.col("_deleted")).select(q(key), "version", "change_id", "valid_from", "valid_to", *rest)
