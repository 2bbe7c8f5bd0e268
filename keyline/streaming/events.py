"""Event-time streaming jobs: trip counts and fryer sessions with watermarks.

Short trips run as two queries.  The first pairs the records of each
micro-batch with each other and with earlier ones that are still in time, and
stages the pairs as Parquet.  The second reads the stage as a stream, sets a
watermark with the one-hour grace and counts per store and day, publishing
count updates keyed by store and window.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyline.plans import fryers, trips
from keyline.session import run_folder
from keyline.sources.logs import read_table_stream
from keyline.sources.sinks import batch_folder, batch_writer, read_batches, read_compacted, write_batch
from keyline.streaming.common import folders, previous_snapshot
from keyline.streaming.live_sessions import SESSION_STATE, LiveSessions
from keyline.streaming.runner import run_with_restarts

# Pair inputs wait this long behind the newest event time.  A pair counts until its day's window and grace end, so
# records up to 25 hours and a pairing interval late are still needed.
PAIR_WATERMARK = timedelta(days=2)
RECORD_SCHEMA = (
    "is_arrival boolean, log_offset long, trip_id string, event_ts timestamp, vehicle_id string, store_id string, "
    "is_new boolean"
)
PAIR_SCHEMA = (
    "dep_offset long, arr_offset long, trip_id string, vehicle_id string, store_id string, trip_date date, "
    "trip_start_time int, duration long, trip_time timestamp"
)


def _new_pairs(batch: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The pairs that a micro-batch of departures and arrivals adds.

    The folder ``seen`` keeps, for every batch, its records and the earlier ones that could still pair.  The watermark is
    ``PAIR_WATERMARK`` behind the log whose newest event is older.  Records behind it are dropped, and so are those
    delivered before.
    """
    spark = batch.sparkSession
    seen_before = previous_snapshot(spark, seen, batch_id, RECORD_SCHEMA)
    newest = [row[0] for row in seen_before.groupBy("is_arrival").agg(
        F.unix_millis(F.max("event_ts")).alias("newest")).select("newest").collect()]
    watermark = datetime.fromtimestamp(0, timezone.utc)
    if len(newest) == 2:
        watermark = max(watermark, watermark + timedelta(milliseconds=min(newest)) - PAIR_WATERMARK)
    records = batch.where(F.col("event_ts") > F.lit(watermark)).dropDuplicates(["is_arrival", "log_offset"]) \
        .withColumn("is_new", F.lit(True))
    if newest:
        pairing = timedelta(milliseconds=trips.PAIR_WINDOW_MS)
        waiting = seen_before.where(F.col("event_ts") >= F.lit(watermark - pairing)).withColumn("is_new", F.lit(False))
        records = records.join(waiting, ["is_arrival", "log_offset"], "left_anti").unionByName(waiting)
    write_batch(records, seen, batch_id)

    # Staged pairs have neither a vehicle type nor a position in the log, so the records don't keep what these come from.
    records = spark.read.schema(RECORD_SCHEMA).parquet(batch_folder(seen, batch_id)).withColumns(
        {"vehicle_type": F.lit(None).cast("string"), "record_ts": F.lit(None).cast("timestamp")})
    departures, arrivals = records.where("NOT is_arrival"), records.where("is_arrival")
    found = trips.pairs(departures.where("is_new"), arrivals)
    if newest:
        found = found.unionByName(trips.pairs(departures.where("NOT is_new"), arrivals.where("is_new")))
    return found


def daily_short_trips_stream(
    spark: SparkSession, tables_dir: str, *, base: str | None = None, files_per_batch: int | None = None, runs: int = 2
) -> DataFrame:
    """Daily short-trip counts from both trip logs read as streams; returns the compacted counts."""
    f = folders(base or run_folder(spark, "daily_short_trips_stream"))

    def start_pairs():
        def side(name, is_arrival, place):
            log = read_table_stream(spark, tables_dir, name, files_per_batch=files_per_batch)
            return log.where(F.col("event_ts").isNotNull()).select(
                F.lit(is_arrival).alias("is_arrival"), "log_offset", "trip_id", "event_ts", place)

        def stage(batch: DataFrame, batch_id: int) -> None:
            pairs = _new_pairs(batch, f["seen"], batch_id)
            write_batch(pairs.select(*[c.split(" ")[0] for c in PAIR_SCHEMA.split(", ")]), f["stage"], batch_id)

        departures, arrivals = side("departures", False, "vehicle_id"), side("arrivals", True, "store_id")
        return (
            departures.unionByName(arrivals, allowMissingColumns=True).writeStream.foreachBatch(stage)
            .option("checkpointLocation", f["stage_checkpoint"])
            .queryName("short_trip_pairs")
            .trigger(availableNow=True)
            .start()
        )

    def start_counts():
        staged = spark.readStream.schema(PAIR_SCHEMA + ", batch_id long").parquet(f["stage"])
        counts = (
            staged.withWatermark("trip_time", trips.GRACE)
            .groupBy("store_id", F.window("trip_time", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("trip_count"))
            .select("store_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trip_count")
        )
        return (
            counts.writeStream.outputMode("update")
            .foreachBatch(batch_writer(f["output"]))
            .option("checkpointLocation", f["checkpoint"])
            .queryName("daily_short_trip_counts")
            .trigger(availableNow=True)
            .start()
        )

    run_with_restarts(start_pairs, runs=runs)
    run_with_restarts(start_counts, runs=runs)
    return read_compacted(spark, f["output"], ["store_id", "window_start"]).select(
        "store_id", "window_start", "window_end", "trip_count"
    )


# Spark drops readings behind the watermark by itself, whether their session is open or not.  With the watermark a year
# behind stream time, the sessions decide instead.  They are closed on stream time, so this keeps no state for longer.
SESSION_WATERMARK_DAYS = 365
CLOSED_OUT = "fryer string, start_ms long, end_ms long, readings long"


def _closed_sessions(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    behind = SESSION_WATERMARK_DAYS * 24 * 3600 * 1000
    watermark = state.getCurrentWatermarkMs()
    stream_time = watermark + behind if watermark > 0 else 0
    live = LiveSessions(state, fryers.GAP_MS)
    closed = live.close(stream_time)
    if not state.hasTimedOut:
        live.add(batches, stream_time)
    live.save(state)
    if live.sessions:
        # A timer fires once the watermark is past it; a session closes when stream time reaches its end and the gap.
        state.setTimeoutTimestamp(min(end for _, end, _ in live.sessions) + fryers.GAP_MS - 1 - behind)
    yield pd.DataFrame([(key[0], *session) for session in closed], columns=["fryer", "start_ms", "end_ms", "readings"])


def closed_fryer_sessions_stream(
    spark: SparkSession, tables_dir: str, *, base: str | None = None, files_per_batch: int | None = None, runs: int = 2
) -> DataFrame:
    """Each fryer session emitted once, when stream time reaches its last reading plus 15 minutes.

    Late readings count as long as their session is open.
    """
    f = folders(base or run_folder(spark, "closed_fryer_sessions_stream"))

    def start():
        raw = read_table_stream(spark, tables_dir, "fryer_readings", files_per_batch=files_per_batch)
        readings = fryers.session_readings(fryers.conform(raw)).where("record_ts IS NOT NULL") \
            .withWatermark("record_ts", f"{SESSION_WATERMARK_DAYS} days") \
            .select("fryer", "log_offset", F.unix_millis("record_ts").alias("t_ms"), "record_ts")
        closed = readings.groupBy("fryer").applyInPandasWithState(
            _closed_sessions, CLOSED_OUT, SESSION_STATE, "append", GroupStateTimeout.EventTimeTimeout
        ).select("fryer", F.timestamp_millis("start_ms").alias("session_start"),
                 F.timestamp_millis("end_ms").alias("session_end"), "readings")
        return (
            closed.writeStream.outputMode("append")
            .foreachBatch(batch_writer(f["output"]))
            .option("checkpointLocation", f["checkpoint"])
            .queryName("closed_fryer_sessions_stream")
            .trigger(availableNow=True)
            .start()
        )

    run_with_restarts(start, runs=runs)
    return read_batches(spark, f["output"]).select(*fryers.SESSION_COLUMNS)
