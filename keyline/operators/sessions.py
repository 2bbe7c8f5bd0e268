"""Sessions: runs of a key's events separated by more than an idle gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.operators.ordered import Blocks, Running, millis_block, running, time_block
from keyline.session import materialize


def sessionize(
    df: DataFrame,
    *,
    key: str,
    ts: str,
    tiebreak: str,
    gap_ms: int,
    block_ms: Blocks = 3_600_000,
    start: str = "session_start",
    end: str = "session_end",
    count: str = "readings",
    checkpoint_pieces: bool = True,
) -> DataFrame:
    """Group each key's events into sessions split by gaps longer than ``gap_ms``.

    Events are sorted by ``ts``; a gap of exactly ``gap_ms`` stays in the
    session.  One row per session: key, first and last time, event count.

    Plan: events are shuffled once on (key, time block) and cut into
    *pieces*, sessions found inside each block on their own.  Pieces of a key
    are disjoint and ordered, so a piece continues the previous one exactly
    when it starts at most ``gap_ms`` after that one ends.  That merge runs
    with block-carried running aggregates over the pieces, which are far
    fewer than the events, so even a key with a third of all events is spread
    over many tasks.  The pieces are checkpointed to the shared folder
    (``checkpoint_pieces``), so the merge passes read them instead of
    recomputing them from the events.
    """
    ms = F.unix_millis(F.col(ts))
    events = df.select(F.col(key), F.col(ts), F.col(tiebreak), ms.alias("_ms"), millis_block(ms, block_ms).alias("_blk"))
    w = Window.partitionBy(key, "_blk").orderBy("_ms", tiebreak)
    gap_before = F.col("_ms") - F.lag("_ms").over(w)
    flagged = events.withColumn("_new", F.when(gap_before.isNull() | (gap_before > gap_ms), 1).otherwise(0))
    cut = flagged.withColumn("_piece", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = cut.groupBy(key, "_blk", "_piece").agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.min("_ms").alias("_first_ms"),
        F.max("_ms").alias("_last_ms"),
        F.count(F.lit(1)).alias("_n"),
    )
    if checkpoint_pieces:
        pieces = materialize(pieces)
    with_prev = running(
        pieces,
        [Running("_prev_end", "_last_ms", "max", include_self=False)],
        [key],
        ["_first_ms"],
        time_block("_first", block_ms),
        keep_block=True,
    )
    starts = with_prev.withColumn(
        "_starts",
        F.when(F.col("_prev_end").isNull() | (F.col("_first_ms") - F.col("_prev_end") > gap_ms), 1).otherwise(0),
    )
    numbered = running(starts, [Running("_sid", "_starts", "sum")], [key], ["_first_ms"], None)
    return numbered.groupBy(key, "_sid").agg(
        F.min("_first").alias(start), F.max("_last").alias(end), F.sum("_n").cast("long").alias(count)
    ).drop("_sid")


def with_session_start(df: DataFrame, *, key: str, ms: str, tiebreak: str, gap_ms: int, out: str, block_ms: Blocks = 3_600_000) -> DataFrame:
    """Each event with the time (in milliseconds, as ``ms``) at which its session starts.

    Sessions are those of :func:`sessionize`.  The previous event and the session's start are carried over blocks of time,
    so a key with very many events is spread over many tasks.
    """
    order = [ms, tiebreak]
    block = millis_block(F.col(ms), block_ms)
    before = running(df, [Running("_before", ms, "max", include_self=False)], [key], order, block, keep_block=True)
    starts = before.withColumn("_first", F.when(
        F.col("_before").isNull() | (F.col(ms) - F.col("_before") > gap_ms), F.col(ms)))
    return running(starts, [Running(out, "_first", "last")], [key], order, None).drop("_before", "_first")
