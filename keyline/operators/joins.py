"""Joins between logs: as-of lookups and time-bounded pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.operators.ordered import Blocks, Running, block_rows, enough_tasks, running, time_block

ASOF = "_asof"


def asof_lookup(
    stream: DataFrame,
    table: DataFrame,
    *,
    stream_key: str,
    stream_ts: str,
    stream_order: str,
    table_key: str,
    table_ts: str,
    table_order: str,
    payload: list[str],
    deleted: str | None = None,
    block_ms: Blocks = 3_600_000,
) -> DataFrame:
    """Each stream row with the table version current at its time, or without one.

    The version is the table record with the same key and the greatest
    ``(table_ts, table_order)`` whose ``table_ts`` is at most the stream
    row's; a table record at the same instant counts as earlier.  Later table
    records never change earlier matches.  The result has the stream's columns
    and ``_asof``: null if there is no such record, else the ``payload`` columns
    and ``_deleted``, whether the record is a tombstone (``deleted`` true).
    Stream rows with a null key are left out.  Orders are whole numbers, such as offsets.

    Both sides are unioned and ordered by time within (key, time block); a
    version from an earlier block is carried in from a small per-block table,
    so a hot key is split over many tasks.
    """
    # The key, the time and the order are columns of their own already.
    stream_cols = [c for c in stream.columns if c not in (stream_key, stream_ts, stream_order)]
    marks = [F.col(deleted).cast("boolean")] if deleted else [F.lit(False)]
    version = F.struct(*[F.col(c) for c in payload], marks[0].alias("_deleted"))
    t = table.select(
        F.col(table_key).alias("_key"),
        F.col(table_ts).alias("_t"),
        F.lit(0).alias("_kind"),
        F.col(table_order).cast("long").alias("_o"),
        version.alias("_version"),
        F.lit(None).cast(stream.select(F.struct(*stream_cols)).schema[0].dataType).alias("_row"),
    ).where(F.col("_key").isNotNull())
    s = stream.select(
        F.col(stream_key).alias("_key"),
        F.col(stream_ts).alias("_t"),
        F.lit(1).alias("_kind"),
        F.col(stream_order).cast("long").alias("_o"),
        F.lit(None).cast(t.schema["_version"].dataType).alias("_version"),
        F.struct(*stream_cols).alias("_row"),
    ).where(F.col("_key").isNotNull())
    both = running(
        t.unionByName(s),
        [Running(ASOF, "_version", "last")],
        ["_key"],
        ["_t", "_kind", "_o"],
        time_block("_t", block_ms),
        tasks=enough_tasks(stream.sparkSession, block_rows(block_ms)),
    )
    own = {stream_key: F.col("_key"), stream_ts: F.col("_t"),
           stream_order: F.col("_o").cast(stream.schema[stream_order].dataType)}
    return both.where(F.col("_kind") == 1).select(
        *[own.get(c, F.col("_row")[c]).alias(c) for c in stream.columns], ASOF)


def asof_join(stream: DataFrame, table: DataFrame, *, payload: list[str], **how) -> DataFrame:
    """Join each stream row to the table version current at its time, see :func:`asof_lookup`.

    A stream row without a version, or whose version is a tombstone, is
    dropped.  The result has the stream's columns plus ``payload``.
    """
    found = asof_lookup(stream, table, payload=payload, **how)
    hits = found.where(F.col(ASOF).isNotNull() & ~F.col(ASOF)["_deleted"])
    return hits.select(*stream.columns, *[F.col(ASOF)[c].alias(c) for c in payload if c not in stream.columns])


def interval_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    within_ms: int,
) -> DataFrame:
    """Pair same-key rows whose times differ by at most ``within_ms`` either way.

    Inclusive at both bounds, and every pair is kept.  Spark plans this as an
    equi-join on the key with a range filter; the column names of the two
    sides must already differ.  Null keys never pair.
    """
    within = F.expr(f"INTERVAL '{within_ms / 1000:.3f}' SECOND")
    # Plain bounds on the two times let a stream join drop state that can't pair any more.
    near = (F.col(right_ts) >= F.col(left_ts) - within) & (F.col(right_ts) <= F.col(left_ts) + within)
    return left.join(right, (F.col(left_key) == F.col(right_key)) & near, "inner")


def nearest_times(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    out: str,
    block_ms: Blocks = 3_600_000,
) -> DataFrame:
    """Every left row with ``out``, the same-key right time nearest to its own, before or after.

    Of two equally near times the later one counts.  Left rows without a match, with a null key or with a null time stay,
    with a null ``out``.  The right times before and after each row come from running aggregates over both sides in time
    order, cut into blocks of time, so neither a key with very many rows nor one with many repeats is compared pair by pair.
    """
    timed = F.col(left_key).isNotNull() & F.col(left_ts).isNotNull()
    rows = left.where(timed).select(
        F.col(left_key).alias("_key"), F.col(left_ts).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp").alias("_mark"), F.struct(*left.columns).alias("_row"))
    marks = right.where(F.col(right_key).isNotNull() & F.col(right_ts).isNotNull()).select(
        F.col(right_key).alias("_key"), F.col(right_ts).alias("_t")).distinct().select(
        "_key", "_t", F.lit(0).alias("_kind"), F.col("_t").alias("_mark"))
    both = rows.unionByName(marks, allowMissingColumns=True)
    # A mark at a row's own time sorts first, so it counts as the one before.
    before = running(both, [Running("_before", "_mark", "max")], ["_key"], ["_t", "_kind"], time_block("_t", block_ms),
                     keep_block=True)
    around = running(before, [Running("_after", "_mark", "min")], ["_key"], ["_t", "_kind"], None, reverse=True)
    to_before = F.unix_micros("_t") - F.unix_micros("_before")
    to_after = F.unix_micros("_after") - F.unix_micros("_t")
    nearest = F.when(F.col("_before").isNull() | (to_after <= to_before), F.col("_after")).otherwise(F.col("_before"))
    found = around.where("_kind = 1").select("_row.*", nearest.alias(out))
    return found.unionByName(left.where(~timed).withColumn(out, F.lit(None).cast("timestamp")))
