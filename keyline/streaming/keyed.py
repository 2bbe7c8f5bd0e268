"""Streaming jobs that remember more per key than a sum.

* Running product scores joined to the product version current when each
  rating arrives: every micro-batch goes on from the totals and product
  versions that the batches before it wrote.
* Oil-wear warnings: readings keyed by fryer (``applyInPandasWithState``), the state holds the fryer's open
  sessions, and every five seconds of processing time (and whenever a fryer
  has new readings) a warning is emitted per live session in the fryer range.
  Stream time is the event-time watermark with no delay: the greatest record
  time seen in earlier micro-batches.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyline.operators.joins import asof_join
from keyline.operators.ordered import balanced_blocks
from keyline.plans import fryers
from keyline.plans import products as catalogue
from keyline.session import run_folder
from keyline.sources.logs import read_table_stream
from keyline.sources.sinks import batch_writer, read_batches, write_batch
from keyline.streaming.common import folders, new_records, previous_snapshot
from keyline.streaming.live_sessions import SESSION_STATE, LiveSessions
from keyline.streaming.runner import run_for, run_with_restarts
from keyline.streaming.tables import TOTALS_SCHEMA, batch_changes

VERSION_SCHEMA = "product_key string, record_ts timestamp, log_offset long, name string, deleted boolean"
SCORE_SCHEMA = "log_offset long, product_id string, score double, name string"


def rating_score_details_stream(
    spark: SparkSession, tables_dir: str, *, base: str | None = None, files_per_batch: int | None = None, runs: int = 2
) -> DataFrame:
    """Running scores joined to the product version current at each rating, from both logs as streams.

    Each micro-batch brings ratings and product updates.  The updates are added to the versions known so far; the ratings
    go on from the totals of the batch before and look up their version among all known ones, as a late rating may need
    an old one.  Both steps cut a product's ratings into blocks, so one with a third of all ratings is spread over
    many tasks.  A product update that arrives in a later batch than a rating never revises it.
    """
    f = folders(base or run_folder(spark, "rating_score_details_stream"))

    def score(batch: DataFrame, batch_id: int) -> None:
        updates = batch.where("is_update").select("product_key", "record_ts", "log_offset", "name", "deleted")
        write_batch(new_records(updates, f["seen_updates"], batch_id), f["stage"], batch_id)
        versions = read_batches(spark, f["stage"], VERSION_SCHEMA).where(F.col("batch_id") <= batch_id)
        totals = previous_snapshot(spark, f["target"], batch_id, TOTALS_SCHEMA)
        ratings = batch.where("NOT is_update").select("product_id", "record_ts", "log_offset", "score")
        rated = new_records(ratings, f["seen"], batch_id).persist()
        changes, new_totals = batch_changes(totals, rated, keep=("record_ts",))
        details = asof_join(
            changes.drop("ratings"), versions, payload=["name"], deleted="deleted",
            stream_key="product_id", stream_ts="record_ts", stream_order="log_offset",
            table_key="product_key", table_ts="record_ts", table_order="log_offset",
            block_ms=balanced_blocks(rated, "record_ts"))
        write_batch(details.select("log_offset", "product_id", "score", "name"), f["output"], batch_id)
        write_batch(new_totals, f["target"], batch_id)
        rated.unpersist()

    def start():
        ratings = read_table_stream(spark, tables_dir, "ratings", files_per_batch=files_per_batch)
        updates = read_table_stream(spark, tables_dir, "products", files_per_batch=files_per_batch)
        changed = catalogue.table_records(catalogue.conform(updates)).select(
            F.lit(True).alias("is_update"), "product_key", "record_ts", "log_offset", "name",
            (F.col("status") == "tombstone").alias("deleted"))
        rated = ratings.select(F.lit(False).alias("is_update"), "product_id", "record_ts", "log_offset", "score")
        return (
            changed.unionByName(rated, allowMissingColumns=True).writeStream.foreachBatch(score)
            .option("checkpointLocation", f["checkpoint"])
            .queryName("rating_score_details_stream")
            .trigger(availableNow=True)
            .start()
        )

    run_with_restarts(start, runs=runs)
    return read_batches(spark, f["output"], SCORE_SCHEMA).select("log_offset", "product_id", "score", "name")


WARNING_OUT = "tick_ms long, fryer string, session_ms long, tpm_prediction string"
TICK_MS = 5000


def _warnings(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    live = LiveSessions(state, fryers.GAP_MS)
    stream_time = state.getCurrentWatermarkMs()
    if not state.hasTimedOut:
        live.add(batches, stream_time)
    live.close(max([stream_time, *(end for _, end, _ in live.sessions)]))
    now = int(time.time() * 1000)
    lo, hi = fryers.FRYER_RANGE
    out = []
    if lo.encode() <= str(key[0]).encode() <= hi.encode():
        for start, _, _ in live.sessions:
            tenths = 2 * ((now - start) // 60000 + 50)
            out.append((now, key[0], start, f"{tenths // 10}.{tenths % 10}"))
    live.save(state)
    if live.sessions:
        state.setTimeoutDuration(TICK_MS)
    yield pd.DataFrame(out, columns=["tick_ms", "fryer", "session_ms", "tpm_prediction"])


def oil_quality_warnings_stream(
    spark: SparkSession, tables_dir: str, *, base: str | None = None, files_per_batch: int | None = None,
    run_seconds: int = 12,
) -> DataFrame:
    """Warnings for live vegetable-oil sessions of fryers in range, from the readings log as a stream.

    Each fryer's timer warns every five seconds, with or without new readings.  The query reads the whole log, goes on
    for ``run_seconds`` and stops.
    """
    f = folders(base or run_folder(spark, "oil_quality_warnings_stream"))

    def start():
        raw = read_table_stream(spark, tables_dir, "fryer_readings", files_per_batch=files_per_batch)
        readings = fryers.session_readings(fryers.conform(raw)).withWatermark("record_ts", "0 seconds")
        keyed = readings.where("record_ts IS NOT NULL").select(
            "fryer", "log_offset", F.unix_millis("record_ts").alias("t_ms"), "record_ts")
        warned = keyed.groupBy("fryer").applyInPandasWithState(
            _warnings, WARNING_OUT, SESSION_STATE, "append", GroupStateTimeout.ProcessingTimeTimeout
        ).select(
            F.timestamp_millis("tick_ms").alias("tick_ts"), "fryer", F.timestamp_millis("session_ms").alias("session"),
            F.lit(fryers.WARNING_MESSAGE).alias("message"), "tpm_prediction")
        return (
            warned.writeStream.outputMode("append")
            .foreachBatch(batch_writer(f["output"]))
            .option("checkpointLocation", f["checkpoint"])
            .queryName("oil_quality_warnings_stream")
            .trigger(processingTime=f"{TICK_MS // 1000} seconds")
            .start()
        )

    run_for(start, seconds=run_seconds)
    return read_batches(spark, f["output"]).select("tick_ts", "fryer", "session", "message", "tpm_prediction")
