"""Streaming jobs that maintain tables and changelogs batch by batch.

Without a table format that has MERGE, a keyed table is kept as change
folders, one per micro-batch (overwrite, so a replayed batch replaces its
own), and read compacted by offset.  The rating changelog also keeps a small
totals snapshot per batch, from which the next batch continues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.numbers import mean_round_up
from keyline.operators.ordered import Running, balanced_offsets, block_rows, enough_tasks, offset_block, running
from keyline.operators.tables import latest_per_key
from keyline.plans import products as catalogue
from keyline.session import run_folder
from keyline.sources.logs import read_table_stream
from keyline.sources.sinks import list_batch_ids, read_batches, write_batch
from keyline.streaming.common import folders, new_records, previous_snapshot
from keyline.streaming.runner import run_with_restarts

PRODUCT_TABLE_SCHEMA = (
    "product_key string, product_id string, name string, price float, vendor string, zone string, log_offset long"
)

PRODUCT_CHANGE_SCHEMA = PRODUCT_TABLE_SCHEMA + ", deleted boolean"


def product_changes(batch_records: DataFrame) -> DataFrame:
    """A batch's changes to the product table: its last 'ok' or 'tombstone' record per key.

    An upsert carries the new row; a tombstone carries ``deleted`` = true.
    """
    latest = latest_per_key(
        catalogue.table_records(batch_records).select("product_key", *catalogue.PAYLOAD, "log_offset", "status"),
        ["product_key"],
        ["log_offset"],
    )
    return latest.select(
        "product_key", *catalogue.PAYLOAD, "log_offset", (F.col("status") == "tombstone").alias("deleted")
    )


SNAPSHOT_PREFIX = "snapshot_upto="


def read_product_table(spark: SparkSession, path: str, snapshots: str | None = None) -> DataFrame:
    """The product table from its change folders: per key the change with the highest
    offset, unless that change deletes it.  Replayed batches rewrite their own folder,
    and offsets decide between batches, so the result does not depend on retries.

    With ``snapshots``, the latest snapshot written by :func:`compact_product_table`
    is read together with only the change folders after it.
    """
    upto = max(list_batch_ids(spark, snapshots, SNAPSHOT_PREFIX), default=None) if snapshots else None
    later = [i for i in list_batch_ids(spark, path) if upto is None or i > upto]
    parts = []
    if upto is not None:
        parts.append(spark.read.schema(PRODUCT_CHANGE_SCHEMA).parquet(f"{snapshots}/{SNAPSHOT_PREFIX}{upto}"))
    if later:
        changes = read_batches(spark, path, PRODUCT_CHANGE_SCHEMA)
        parts.append(changes.where(F.col("batch_id") > F.lit(-1 if upto is None else upto)).drop("batch_id"))
    if not parts:
        return spark.createDataFrame([], PRODUCT_TABLE_SCHEMA)
    changes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = latest_per_key(changes, ["product_key"], ["log_offset"])
    return latest.where(~F.col("deleted")).select("product_key", *catalogue.PAYLOAD, "log_offset")


def compact_product_table(spark: SparkSession, path: str, snapshots: str) -> int | None:
    """Write the current table as a snapshot covering every complete change folder.

    Later reads with ``snapshots`` scan the snapshot and the newer folders
    only.  Nothing is deleted; old folders can be expired by the storage's own
    retention.  Returns the batch id the snapshot covers.
    """
    ids = list_batch_ids(spark, path)
    if not ids:
        return None
    upto = ids[-1]
    covered = read_batches(spark, path, PRODUCT_CHANGE_SCHEMA).where(F.col("batch_id") <= upto)
    current = latest_per_key(covered.drop("batch_id"), ["product_key"], ["log_offset"])
    prior = max(list_batch_ids(spark, snapshots, SNAPSHOT_PREFIX), default=None)
    if prior is not None:
        base = spark.read.schema(PRODUCT_CHANGE_SCHEMA).parquet(f"{snapshots}/{SNAPSHOT_PREFIX}{prior}")
        current = latest_per_key(
            base.unionByName(covered.where(F.col("batch_id") > prior).drop("batch_id")), ["product_key"], ["log_offset"]
        )
    current.where(~F.col("deleted")).write.mode("overwrite").parquet(f"{snapshots}/{SNAPSHOT_PREFIX}{upto}")
    return upto


def product_table_upsert(
    spark: SparkSession, tables_dir: str, *, base: str | None = None, files_per_batch: int | None = None, runs: int = 2
) -> DataFrame:
    """Keep the product table current from the update log read as a stream.

    Each micro-batch writes only its own upserts and deletes into the
    folder for its batch id (overwrite), and quarantines invalid records;
    the table is those changes compacted by offset.  A batch therefore costs
    its own size, not the table's.
    """
    f = folders(base or run_folder(spark, "product_table_upsert"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        conformed = catalogue.conform(new_records(batch, f["seen"], batch_id)).persist()
        write_batch(conformed.where(F.col("status").isin("invalid", "no_key")), f["quarantine"], batch_id)
        write_batch(product_changes(conformed), f["target"], batch_id)
        conformed.unpersist()

    def start():
        updates = read_table_stream(spark, tables_dir, "products", files_per_batch=files_per_batch)
        return (
            updates.writeStream.foreachBatch(merge)
            .option("checkpointLocation", f["checkpoint"])
            .queryName("product_table_upsert")
            .trigger(availableNow=True)
            .start()
        )

    run_with_restarts(start, runs=runs)
    return read_product_table(spark, f["target"])


TOTALS_SCHEMA = "product_id string, n long, s long"
CHANGE_SCHEMA = "product_id string, log_offset long, score double, ratings int"


def batch_changes(totals: DataFrame, batch: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Running averages for one batch of ratings, continuing from ``totals``.

    Returns the batch's changes (one row per rating, with its columns in ``keep``) and the new totals.
    """
    blocks = balanced_offsets(batch)
    # The totals come before the first offset, so the sums go on from them.
    steps = totals.select("product_id", F.lit(-1).cast("long").alias("log_offset"), "n", "s").unionByName(
        batch.select("product_id", "log_offset", *keep, F.lit(1).cast("long").alias("n"), F.col("score").cast("long").alias("s")),
        allowMissingColumns=True)
    run = running(
        steps,
        [Running("_n", "n", "sum"), Running("_s", "s", "sum")],
        ["product_id"],
        ["log_offset"],
        offset_block("log_offset", blocks),
        tasks=enough_tasks(batch.sparkSession, block_rows(blocks)),
    )
    changes = run.where(F.col("log_offset") >= 0).select(
        "product_id", "log_offset", *keep, mean_round_up(F.col("_s"), F.col("_n")).alias("score"),
        F.col("_n").cast("int").alias("ratings"))
    new_totals = steps.groupBy("product_id").agg(F.sum("n").alias("n"), F.coalesce(F.sum("s"), F.lit(0)).alias("s"))
    return changes, new_totals


def write_rating_changelog(
    spark: SparkSession, tables_dir: str, *, base: str | None = None, files_per_batch: int | None = None, runs: int = 2
) -> DataFrame:
    """Append running rating averages to a changelog in batches; return it compacted.

    Batch N continues from the totals snapshot of the latest earlier batch
    and writes its changes and its totals into folders named for N, so a
    retried batch is stored once.
    """
    f = folders(base or run_folder(spark, "write_rating_changelog"))
    totals_path = f["target"]

    def append(batch: DataFrame, batch_id: int) -> None:
        totals = previous_snapshot(spark, totals_path, batch_id, TOTALS_SCHEMA)
        rated = new_records(batch, f["seen"], batch_id).persist()
        changes, new_totals = batch_changes(totals, rated)
        write_batch(changes, f["output"], batch_id)
        write_batch(new_totals, totals_path, batch_id)
        rated.unpersist()

    def start():
        ratings = read_table_stream(spark, tables_dir, "ratings", files_per_batch=files_per_batch)
        return (
            ratings.select("product_id", "log_offset", "score").writeStream.foreachBatch(append)
            .option("checkpointLocation", f["checkpoint"])
            .queryName("write_rating_changelog")
            .trigger(availableNow=True)
            .start()
        )

    run_with_restarts(start, runs=runs)
    return read_compacted_changelog(spark, f["output"])


def read_compacted_changelog(spark: SparkSession, path: str) -> DataFrame:
    """The changelog compacted to the row with the highest offset per product.

    A rating that a later batch counts once more was delivered again, so its row of the first batch stays.
    """
    changes = read_batches(spark, path).withColumn("_first", -F.col("batch_id")).drop("batch_id")
    return latest_per_key(changes, ["product_id"], ["log_offset", "_first"]).select(
        "product_id", "score", "ratings"
    )
