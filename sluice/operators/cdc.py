"""Change-data capture: high-water marks, landed change batches and snapshots.

A change batch holds full after-images of rows changed since the previous
run, with ``batch_id`` naming the run that landed it. The newest image of a
key wins by ``(lastmodified, batch_id)``; a soft-deleted winner removes the
key from the current snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.runtime import join_checked


def modified_since(df: DataFrame, mark, ts_col: str = "lastmodified") -> DataFrame:
    """Rows strictly newer than ``mark``; with no mark (None) every row.

    The comparison is a plain typed predicate, so it reaches the Parquet
    scan or the database's WHERE clause.
    """
    if mark is None:
        return df
    return df.where(F.col(ts_col) > F.lit(mark).cast("timestamp"))


def current_marks(marks: DataFrame, table_col: str = "table_name") -> DataFrame:
    """Per table, the mark row with the highest ``batch_id``."""
    return marks.groupBy(table_col).agg(
        F.max(F.struct("batch_id", "high_water")).alias("_m")
    ).select(table_col, F.col("_m.batch_id").alias("batch_id"), F.col("_m.high_water").alias("high_water"))


def advance_marks(marks: DataFrame, changes: DataFrame, ts_col: str = "lastmodified") -> DataFrame:
    """Each table's next mark from its landed rows; a mark never moves back.

    ``changes`` has ``table_name`` and ``ts_col``. Tables without changes
    keep their mark; tables without a mark get the newest landed value.
    """
    landed = changes.groupBy("table_name").agg(F.max(ts_col).alias("_landed"))
    cur = current_marks(marks)
    return (
        cur.join(landed, "table_name", "full_outer")
        .select(
            "table_name",
            F.greatest(F.col("high_water"), F.col("_landed")).alias("high_water"),
            (F.coalesce(F.col("batch_id"), F.lit(0)) + F.when(F.col("_landed").isNotNull(), 1).otherwise(0)).alias(
                "batch_id"
            ),
        )
    )


def newest_image(
    images: DataFrame,
    key: str,
    columns: Sequence[str],
    ts_col: str = "lastmodified",
    batch_col: str = "batch_id",
) -> DataFrame:
    """Per key the image with the latest ``ts_col``, then highest ``batch_col``.

    A grouped ``max`` over ``struct(ts, batch, columns...)``: null timestamps
    rank lowest, exact copies collapse, and a remaining tie between
    different images resolves deterministically. The aggregate has a partial
    step on every partition, so keys with many images combine map-side.
    Returns ``key``, ``columns`` (without ``batch_col`` unless listed) and ``batch_col``.
    """
    rest = [c for c in columns if c not in (key, ts_col, batch_col)]
    best = images.groupBy(key).agg(
        F.max(F.struct(F.col(ts_col), F.col(batch_col), *[F.col(c) for c in rest])).alias("_w")
    )
    return best.select(
        *[F.col(key) if c == key else F.col(f"_w.{c}").alias(c) for c in columns],
        F.col(f"_w.{batch_col}").alias(batch_col),
    )


def not_deleted(df: DataFrame, deleted_col: str = "is_deleted") -> DataFrame:
    """Rows whose soft-delete flag is not true (null counts as not deleted)."""
    return df.where(~F.coalesce(F.col(deleted_col), F.lit(False)))


def current_snapshot(deltas: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Rebuild the current table: newest image per key, then drop soft-deleted keys."""
    return not_deleted(newest_image(deltas, key, columns)).select(*columns)


def batch_summary(deltas: DataFrame, key: str = "order_id") -> DataFrame:
    """Per batch: images, distinct keys, first-seen keys, soft deletes, lastmodified range.

    Images are first folded per (batch, key) with a map-side step, so even
    masses of repeated rows shrink before any shuffle; the first batch of
    each key is then a window over that much smaller frame, whose groups are
    bounded by the number of batches.
    """
    per_key = deltas.groupBy("batch_id", key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("is_deleted")).alias("_del"),
        F.min("lastmodified").alias("_min"),
        F.max("lastmodified").alias("_max"),
    )
    first = F.min("batch_id").over(Window.partitionBy(key))
    return (
        per_key.withColumn("_first", first)
        .groupBy("batch_id")
        .agg(
            F.sum("_n").alias("images"),
            F.count(F.lit(1)).alias("distinct_orders"),
            F.count_if(F.col("_first") == F.col("batch_id")).alias("new_orders"),
            F.sum("_del").alias("deleted_images"),
            F.min("_min").alias("min_lastmodified"),
            F.max("_max").alias("max_lastmodified"),
        )
    )


def late_images(deltas: DataFrame, key: str = "order_id") -> DataFrame:
    """Images at or below the previous batch's newest lastmodified.

    The per-batch maxima are one row per batch (a tiny frame), so the lag
    over it runs on one task and the result is joined back by size check.
    """
    per_batch = deltas.groupBy("batch_id").agg(F.max("lastmodified").alias("_max"))
    prev = per_batch.withColumn("prev_mark", F.lag("_max").over(Window.orderBy("batch_id"))).select(
        "batch_id", "prev_mark"
    )
    joined = join_checked(deltas.select(key, "batch_id", "lastmodified"), prev, "batch_id", "inner")
    return joined.where(F.col("lastmodified").isNotNull() & (F.col("lastmodified") <= F.col("prev_mark"))).select(
        key, "batch_id", "lastmodified", "prev_mark"
    )


def version_history(deltas: DataFrame, key: str, source_columns: Sequence[str], value_columns: Sequence[str]) -> DataFrame:
    """Validity intervals per key from landed images.

    Repeated images (equal in every source column) count once, at their
    lowest batch. The dedup is a grouped aggregate with a map-side step, so
    repeated rows collapse before the shuffle; the window then sees one row
    per version (groups bounded by the number of batches).
    """
    images = deltas.where(F.col("lastmodified").isNotNull())
    distinct_images = images.groupBy(*source_columns).agg(F.min("batch_id").alias("batch_id"))
    # Images tied on (lastmodified, batch_id) are ordered by their values, so reruns agree.
    tie_break = [c for c in source_columns if c not in (key, "lastmodified")]
    w = Window.partitionBy(key).orderBy("lastmodified", "batch_id", *tie_break)
    return distinct_images.select(
        key,
        F.row_number().over(w).cast("int").alias("version"),
        *value_columns,
        F.col("lastmodified").alias("valid_from"),
        F.lead("lastmodified").over(w).alias("valid_to"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_current"),
    )


def _null_safe_equal(a: str, b: str, columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{a}{c}").eqNullSafe(F.col(f"{b}{c}"))
    return cond


def reconcile(deltas: DataFrame, source: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Orders whose rebuilt image differs from the source, or that exist on one side only.

    Every image tied for newest is kept, so an ambiguous key is reported
    only when no tied image matches the source.
    """
    rest = [c for c in columns if c != key]
    w = Window.partitionBy(key).orderBy(F.col("lastmodified").desc_nulls_last(), F.col("batch_id").desc())
    # Exact copies collapse map-side first, so the window sees at most one row per image.
    images = deltas.select(*columns, "batch_id").dropDuplicates()
    tied = (
        images.withColumn("_r", F.rank().over(w))
        .where("_r = 1")
        .select(key, *[F.col(c).alias(f"d_{c}") for c in rest], F.lit(True).alias("_in_d"))
        .dropDuplicates()
    )
    src = source.select(key, *[F.col(c).alias(f"s_{c}") for c in rest], F.lit(True).alias("_in_s"))
    joined = src.join(tied, key, "full_outer")
    match = F.coalesce(F.col("_in_s") & F.col("_in_d") & _null_safe_equal("s_", "d_", rest), F.lit(False))
    per_key = joined.groupBy(key).agg(
        F.max(F.coalesce(F.col("_in_s"), F.lit(False))).alias("_s"),
        F.max(F.coalesce(F.col("_in_d"), F.lit(False))).alias("_d"),
        F.max(match).alias("_match"),
        F.max("s_lastmodified").alias("source_lastmodified"),
        F.max("d_lastmodified").alias("delta_lastmodified"),
    )
    issue = (
        F.when(~F.col("_d"), F.lit("missing_in_deltas"))
        .when(~F.col("_s"), F.lit("missing_in_source"))
        .when(~F.col("_match"), F.lit("different"))
    )
    return per_key.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        key, "issue", "source_lastmodified", "delta_lastmodified"
    )


def marks_recovery(deltas: DataFrame, marks: DataFrame, table_name: str) -> DataFrame:
    """Landed batches against committed marks: committed, uncommitted or mark-only."""
    landed = deltas.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.max("lastmodified").alias("landed_max")
    )
    committed = (
        marks.where(F.col("table_name") == F.lit(table_name))
        .groupBy("batch_id")
        .agg(F.max("high_water").alias("committed_mark"))
    )
    j = landed.join(committed, "batch_id", "full_outer")
    status = (
        F.when(F.col("landed_rows").isNotNull() & F.col("committed_mark").isNotNull(), F.lit("committed"))
        .when(F.col("landed_rows").isNotNull(), F.lit("uncommitted"))
        .otherwise(F.lit("mark_only"))
    )
    return j.select(
        "batch_id",
        F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint").alias("landed_rows"),
        "landed_max",
        "committed_mark",
        status.alias("status"),
    )


def unseen_images(candidates: DataFrame, landed: DataFrame, columns: Sequence[str], ts_col: str = "lastmodified", since=None) -> DataFrame:
    """Candidates whose image (all ``columns``, null-safe) was never landed.

    Equal images have equal timestamps, so only landed images newer than
    ``since`` (epoch microseconds) can match: that filter reaches the scan of the landed history.
    """
    history = landed.select(*columns)
    if since is not None:
        history = history.where(F.col(ts_col) > F.timestamp_micros(F.lit(since)))
    cond = [candidates[c].eqNullSafe(history[c]) for c in columns]
    return candidates.join(history, cond, "left_anti")


def extraction_lag(marks: DataFrame, sources: dict[str, DataFrame], ts_col: str = "lastmodified") -> DataFrame:
    """Per source table: committed mark, newest source change, rows waiting and lag.

    The current marks are one scalar per table (the mark table has a row per
    committed run), read once; each source is then scanned once for its
    ``max`` and a count of rows newer than its mark. Tables with no committed
    mark count every row as waiting.
    """
    cur = current_marks(marks).where(F.col("table_name").isin(list(sources)))
    known = {r.table_name: r.mark for r in cur.select("table_name", F.unix_micros("high_water").alias("mark")).collect()}
    parts = []
    for name, src in sources.items():
        mark = known.get(name)
        waiting = F.lit(True) if mark is None else F.col(ts_col) > F.timestamp_micros(F.lit(mark))
        parts.append(
            src.agg(F.max(ts_col).alias("newest_change"), F.count_if(waiting).alias("waiting_rows")).select(
                F.lit(name).alias("table_name"), "*"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    marks_now = cur.select("table_name", F.col("high_water").alias("mark"), F.col("batch_id"))
    return out.join(F.broadcast(marks_now), "table_name", "left").select(
        "table_name",
        F.col("mark").alias("committed_mark"),
        F.col("batch_id").alias("committed_batch"),
        "newest_change",
        "waiting_rows",
        (F.unix_seconds("newest_change") - F.unix_seconds("mark")).alias("lag_seconds"),
    )
