"""Continuously maintained counts and averages, published as keyed updates.

Each job reads its log as a file stream, drops redeliveries, keeps its
aggregate in Spark's state store (checkpointed) or in tables written batch by
batch, and writes the keys updated by every micro-batch into that batch's own folder.  Reading the output
compacted (latest batch per key) gives the current value per key; a retried
batch rewrites its own folder, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.numbers import mean_round_up
from keyline.operators.tables import latest_per_key
from keyline.plans import meals, words
from keyline.plans import products as catalogue
from keyline.session import materialize, run_folder
from keyline.sources.logs import read_table_stream
from keyline.sources.sinks import batch_writer, list_batch_ids, read_batches, read_compacted, write_batch
from keyline.streaming.common import drop_redeliveries, folders, new_records
from keyline.streaming.runner import run_with_restarts


def _start_update_query(agg: DataFrame, f: dict[str, str], name: str):
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(batch_writer(f["output"]))
        .option("checkpointLocation", f["checkpoint"])
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def word_count_stream(
    spark: SparkSession, tables_dir: str, *, base: str | None = None, files_per_batch: int | None = None, runs: int = 2
) -> DataFrame:
    """Word counts kept up to date from the line log; returns the compacted counts."""
    f = folders(base or run_folder(spark, "word_count_stream"))

    def start():
        lines = drop_redeliveries(read_table_stream(spark, tables_dir, "text_lines", files_per_batch=files_per_batch))
        agg = words.words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
        return _start_update_query(agg, f, "word_count_stream")

    run_with_restarts(start, runs=runs)
    return read_compacted(spark, f["output"], ["word"]).select(
        "word", F.col("occurrences").cast("string").alias("count")
    )


def rating_average_stream(
    spark: SparkSession, tables_dir: str, *, base: str | None = None, files_per_batch: int | None = None, runs: int = 2
) -> DataFrame:
    """Per-product count and sum kept as state; returns the compacted averages."""
    f = folders(base or run_folder(spark, "rating_average_stream"))

    def start():
        ratings = drop_redeliveries(read_table_stream(spark, tables_dir, "ratings", files_per_batch=files_per_batch))
        agg = ratings.groupBy("product_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("long")).alias("s")
        )
        return _start_update_query(agg, f, "rating_average_stream")

    run_with_restarts(start, runs=runs)
    return read_compacted(spark, f["output"], ["product_id"]).select(
        "product_id", mean_round_up(F.col("s"), F.col("n")).alias("score"), F.col("n").cast("int").alias("ratings")
    )


USER_SCHEMA = "user_name string, meal string, log_offset long"
MEAL_SCHEMA = "meal string, n long"


def meal_count_changes(accepted: DataFrame, users: DataFrame, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What a batch of accepted meal lines changes: the users' new meals, and the new counts of the meals it touches.

    ``users`` has each earlier user's meal and ``counts`` the users of each meal.  Only a user's last line of the batch
    counts, found map-side, so a user with very many lines costs no more than another.  A meal that nobody holds after the
    batch is counted at 0.
    """
    latest = latest_per_key(accepted, ["user_name"], ["log_offset"])
    before = users.select("user_name", F.col("meal").alias("_meal"), F.col("log_offset").alias("_offset"))
    moved = materialize(latest.join(before, "user_name", "left")
                        .where(F.col("_offset").isNull() | (F.col("_offset") < F.col("log_offset"))))
    steps = moved.select("meal", F.lit(1).alias("_d")) \
        .unionByName(moved.where(F.col("_meal").isNotNull()).select(F.col("_meal").alias("meal"), F.lit(-1).alias("_d"))) \
        .unionByName(accepted.select("meal", F.lit(0).alias("_d")))
    touched = steps.groupBy("meal").agg(F.sum("_d").alias("_d")).join(counts, "meal", "left").select(
        "meal", (F.coalesce("n", F.lit(0)) + F.col("_d")).alias("n"))
    return moved.select("user_name", "meal", "log_offset"), touched


def favourite_meal_count_stream(
    spark: SparkSession, tables_dir: str, *, base: str | None = None, files_per_batch: int | None = None, runs: int = 2
) -> DataFrame:
    """Favourite-meal counts with retractions, from the profile log as a stream.

    Every micro-batch takes users from their old meal to their new one, and writes both the users and the meals that it
    changed into folders of its own, from which the next batch goes on.
    """
    f = folders(base or run_folder(spark, "favourite_meal_count_stream"))

    def earlier(path: str, batch_id: int, schema: str, key: str) -> DataFrame:
        if not any(done < batch_id for done in list_batch_ids(spark, path)):
            return spark.createDataFrame([], schema)
        rows = read_batches(spark, path, schema).where(F.col("batch_id") < batch_id)
        return latest_per_key(rows, [key], ["batch_id"]).drop("batch_id")

    def count(batch: DataFrame, batch_id: int) -> None:
        accepted = meals.accepted(new_records(batch, f["seen"], batch_id)).persist()
        users, touched = meal_count_changes(
            accepted, earlier(f["stage"], batch_id, USER_SCHEMA, "user_name"),
            earlier(f["output"], batch_id, MEAL_SCHEMA, "meal"))
        write_batch(users, f["stage"], batch_id)
        write_batch(touched, f["output"], batch_id)
        accepted.unpersist()

    def start():
        updates = read_table_stream(spark, tables_dir, "profile_updates", files_per_batch=files_per_batch)
        return (
            updates.writeStream.foreachBatch(count)
            .option("checkpointLocation", f["checkpoint"])
            .queryName("favourite_meal_count_stream")
            .trigger(availableNow=True)
            .start()
        )

    run_with_restarts(start, runs=runs)
    return read_compacted(spark, f["output"], ["meal"]).select("meal", F.col("n").cast("string").alias("count"))


def rating_enrich_stream(
    spark: SparkSession, tables_dir: str, *, base: str | None = None, files_per_batch: int | None = None, runs: int = 2
) -> DataFrame:
    """Per-product averages from the ratings stream, each update enriched with the product's current name.

    The averages are stateful; the product table is the static side of the
    join and is re-read from the update log in every micro-batch, so an
    update's enrichment uses the catalogue as it is when the batch runs.
    Updates for products without a current row are dropped, and earlier
    output is never revised.
    """
    f = folders(base or run_folder(spark, "rating_enrich_stream"))

    def enrich(batch: DataFrame, batch_id: int) -> None:
        scores = batch.select("product_id", mean_round_up(F.col("s"), F.col("n")).alias("score"))
        table = catalogue.product_table(spark, tables_dir).select("product_key", "name")
        joined = scores.join(table, scores["product_id"] == table["product_key"], "inner")
        write_batch(joined.select("product_id", "score", "name"), f["output"], batch_id)

    def start():
        ratings = drop_redeliveries(read_table_stream(spark, tables_dir, "ratings", files_per_batch=files_per_batch))
        agg = ratings.groupBy("product_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("long")).alias("s")
        )
        return (
            agg.writeStream.outputMode("update")
            .foreachBatch(enrich)
            .option("checkpointLocation", f["checkpoint"])
            .queryName("rating_enrich_stream")
            .trigger(availableNow=True)
            .start()
        )

    run_with_restarts(start, runs=runs)
    return read_compacted(spark, f["output"], ["product_id"]).select("product_id", "score", "name")
