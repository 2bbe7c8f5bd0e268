"""Stateless streaming jobs that append records to outputs exactly once.

Each micro-batch is written into its own ``batch_id=N`` folder (overwrite),
so a batch replayed after a failure replaces its earlier attempt, and
redelivered records are removed by offset before they are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.plans import sales, trucks
from keyline.session import run_folder
from keyline.sources.logs import read_table_stream
from keyline.sources.sinks import read_batches, write_batch
from keyline.streaming.common import folders, latest_at_first_start, new_records
from keyline.streaming.runner import run_with_restarts


#: When the job that starts at the latest position was first started (UTC).
FIRST_START = "2026-03-15 00:00:00"


def _route_orders(
    spark: SparkSession, tables_dir: str, job: str, f: dict[str, str], *, after: int | None, files_per_batch: int | None, runs: int
) -> DataFrame:
    """Route the orders behind offset ``after`` (all if none) into the error and notification outputs."""

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = trucks.decode(new_records(batch, f["seen"], batch_id)).persist()
        write_batch(trucks.route(decoded), f["output"], batch_id, partition_by=["route"])
        write_batch(decoded.where(F.col("reason").isNotNull()), f["quarantine"], batch_id)
        decoded.unpersist()

    def start():
        orders = read_table_stream(spark, tables_dir, "truck_orders", files_per_batch=files_per_batch)
        if after is not None:
            orders = orders.where(F.col("log_offset") > after)
        return (
            orders.writeStream.foreachBatch(write)
            .option("checkpointLocation", f["checkpoint"])
            .queryName(job)
            .trigger(availableNow=True)
            .start()
        )

    run_with_restarts(start, runs=runs)
    schema = "log_offset long, order_number long, message string, route string"
    return read_batches(spark, f["output"], schema).select("log_offset", "order_number", "route", "message")


def order_routing_stream(
    spark: SparkSession, tables_dir: str, *, base: str | None = None, files_per_batch: int | None = None, runs: int = 2
) -> DataFrame:
    """Route binary truck orders continuously into the error and notification outputs."""
    f = folders(base or run_folder(spark, "order_routing_stream"))
    return _route_orders(spark, tables_dir, "order_routing_stream", f, after=None, files_per_batch=files_per_batch, runs=runs)


def order_routing_from_latest(
    spark: SparkSession, tables_dir: str, *, started_at: str | None = FIRST_START, base: str | None = None,
    files_per_batch: int | None = None, runs: int = 2
) -> DataFrame:
    """Route the truck orders that arrive after the job first starts, and skip the backlog it finds.

    ``started_at`` is that first start; with none it is now.  A restart (the same ``base``) goes on where the job stopped:
    orders that arrived in between are routed, and backlog that is delivered again is not.
    """
    f = folders(base or run_folder(spark, "order_routing_from_latest"))
    after = latest_at_first_start(spark, f["start"], tables_dir, "truck_orders", started_at)
    return _route_orders(
        spark, tables_dir, "order_routing_from_latest", f, after=after, files_per_batch=files_per_batch, runs=runs)


def order_to_sale_stream(
    spark: SparkSession, tables_dir: str, *, base: str | None = None, files_per_batch: int | None = None, runs: int = 2
) -> DataFrame:
    """Turn unpaid meal orders into sales continuously, each sale written once."""
    f = folders(base or run_folder(spark, "order_to_sale_stream"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(sales.sales(new_records(batch, f["seen"], batch_id)), f["output"], batch_id)

    def start():
        orders = read_table_stream(spark, tables_dir, "meal_orders", files_per_batch=files_per_batch)
        return (
            orders.writeStream.foreachBatch(write)
            .option("checkpointLocation", f["checkpoint"])
            .queryName("order_to_sale_stream")
            .trigger(availableNow=True)
            .start()
        )

    run_with_restarts(start, runs=runs)
    return read_batches(spark, f["output"]).select(*sales.SALE_COLUMNS)
