"""Pieces shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.times import utc_timestamp
from keyline.operators.ordered import enough_tasks
from keyline.sources.logs import dedupe_log, read_table
from keyline.sources.sinks import batch_folder, is_complete, list_batch_ids, write_batch


def drop_redeliveries(stream: DataFrame) -> DataFrame:
    """Streaming dedupe on ``log_offset`` that keeps late records.

    The watermark follows the position in the log, not the record time: a new record is never behind it, however
    late its record time, and a redelivered one always is.  State holds the newest positions only.  Batches must
    bring the log in offset order.
    """
    # A watermark starts at time 0, and what isn't after it is late, so the first offset must come after it.
    position = F.timestamp_millis(F.col("log_offset") + 1)
    placed = stream.withColumn("_position", position).withWatermark("_position", "0 seconds")
    return placed.dropDuplicatesWithinWatermark(["log_offset"]).drop("_position")


def previous_snapshot(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What the latest complete batch before ``batch_id`` wrote under ``path``."""
    earlier = [i for i in list_batch_ids(spark, path) if i < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(path, max(earlier)))


def new_records(batch: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """A micro-batch of a log without redeliveries, for jobs that write batch by batch.

    As with :func:`drop_redeliveries`, a record is new if its offset comes after all those of earlier batches.  The folder
    ``seen`` keeps the last offset of every batch, so no state is written for single records, and a retried batch gets
    the same rows again.
    """
    spark = batch.sparkSession
    before = previous_snapshot(spark, seen, batch_id, "latest long, records long").first()
    last = F.lit(before["latest"] if before else None).cast("long")
    write_batch(batch.agg(F.greatest(F.max("log_offset"), last).alias("latest"), F.count(F.lit(1)).alias("records")),
                seen, batch_id)
    records = spark.read.schema("latest long, records long").parquet(batch_folder(seen, batch_id)).first()["records"]
    later = F.coalesce(F.col("log_offset") > last, F.lit(True))
    return dedupe_log(batch.where(later), tasks=enough_tasks(spark, records))


def folders(base: str) -> dict[str, str]:
    """Standard sub-folders of one streaming job's run folder."""
    return {
        "checkpoint": f"{base}/checkpoint",
        "output": f"{base}/output",
        "quarantine": f"{base}/quarantine",
        "stage": f"{base}/stage",
        "stage_checkpoint": f"{base}/stage_checkpoint",
        "target": f"{base}/target",
        "start": f"{base}/start",
        "seen": f"{base}/seen",
        "seen_updates": f"{base}/seen_updates",
    }


def latest_at_first_start(
    spark: SparkSession, folder: str, tables_dir: str, name: str, started_at: str | None = None
) -> int | None:
    """The latest offset that the log ``name`` had when a job first started, or none if it was empty.

    It is found once and kept in ``folder``, beside the job's checkpoint.  A restarted job gets the same offset again, so
    what arrived while it was stopped isn't taken for backlog.  ``started_at`` (UTC) replays a start in the past: the log
    then reaches up to the greatest offset whose record time is before it.
    """
    if not is_complete(spark, folder):
        log = read_table(spark, tables_dir, name)
        if started_at is not None:
            log = log.where(F.col("record_ts") < utc_timestamp(started_at))
        log.agg(F.max("log_offset").alias("latest")).write.mode("overwrite").parquet(folder)
    return spark.read.schema("latest long").parquet(folder).first()["latest"]
