"""The batch jobs by name, with how each one's output is written.

Used by the command line (``python -m keyline``).  ``keys`` cluster a keyed
output by its key; ``reject`` names the column whose value sends a row to
the quarantine output instead of the main one.  A job with ``outputs`` has
several tables to write, which it computes together: the main one under "" and
others by the ending of their folder.  A job with ``upsert`` keeps a keyed table
up to date: each run adds only the rows that changed, by these order columns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.plans import demand, fryers, logs, meals, products, ratings, sales, trips, trucks, words
from keyline.session import materialize
from keyline.sources.sinks import upsert_table


@dataclass(frozen=True)
class Job:
    run: Callable[[SparkSession, str], DataFrame]
    keys: list[str] = field(default_factory=list)
    reject: Callable[[], Column] | None = None
    partition_by: list[str] = field(default_factory=list)
    outputs: Callable[[SparkSession, str], dict[str, DataFrame]] | None = None
    upsert: list[str] = field(default_factory=list)


def _reason() -> Column:
    return F.col("reason").isNotNull()


JOBS: dict[str, Job] = {
    "log_health_report": Job(logs.log_health_report),
    "rating_average": Job(ratings.rating_average, ["product_id"]),
    "rating_average_changes": Job(ratings.rating_average_changes, ["product_id"]),
    "rating_daily_average": Job(ratings.rating_daily_average, ["product_id"]),
    "rating_score_lists": Job(ratings.rating_score_lists, ["product_id"]),
    "distinct_raters": Job(ratings.distinct_raters_estimate, ["product_id"]),
    "ratings_by_product": Job(ratings.ratings_by_product, partition_by=["bucket"]),
    "deduplicated_ratings": Job(ratings.deduplicated_ratings),
    "rating_enrich": Job(ratings.rating_enrich, ["product_id"]),
    "rating_score_details": Job(ratings.rating_score_details, ["product_id"]),
    "unmatched_ratings": Job(ratings.unmatched_ratings, ["product_id"]),
    "vendor_rating_average": Job(ratings.vendor_rating_average, ["vendor"]),
    "similar_products": Job(ratings.similar_products, ["product_id"]),
    "conform_products": Job(products.conform_products, reject=lambda: F.col("status").isin("invalid", "no_key")),
    "product_table": Job(products.product_table, ["product_key"]),
    "product_versions": Job(products.product_versions, ["product_key"]),
    "products_per_vendor": Job(products.vendor_product_counts, ["vendor"]),
    "word_count": Job(words.word_count, ["word"]),
    "tokenize_lines": Job(words.tokenize_lines),
    "hourly_word_counts": Job(words.hourly_word_counts, ["window_start"]),
    "top_words": Job(words.word_count_top_k),
    "profile_meal_parse": Job(meals.profile_meal_parse, reject=lambda: F.col("status") == "no_meal"),
    "current_favourite_meal": Job(meals.current_favourite_meal, ["user_name"], upsert=["log_offset"]),
    "favourite_meal_count": Job(meals.favourite_meal_count, ["meal"]),
    "favourite_meal_changes": Job(meals.favourite_meal_changes, ["meal"]),
    "ingest_truck_orders": Job(trucks.ingest_truck_orders, reject=_reason),
    "order_routing": Job(trucks.order_routing, partition_by=["route"], outputs=trucks.routing_outputs),
    "truck_items_hourly": Job(trucks.truck_items_hourly),
    "export_truck_orders": Job(trucks.export_truck_orders, partition_by=["route"]),
    "order_to_sale": Job(sales.order_to_sale, ["order_key"]),
    "order_ingredients": Job(sales.order_ingredients),
    "ingredient_usage_daily": Job(sales.ingredient_usage_daily),
    "ingredient_demand_forecast": Job(demand.ingredient_demand_forecast, outputs=demand.forecast_outputs),
    "daily_sales_totals": Job(sales.daily_sales_totals),
    "missed_allergen_notes": Job(sales.missed_allergen_notes),
    "ingest_order_json": Job(sales.ingest_order_json, reject=_reason),
    "order_to_sale_json": Job(sales.order_to_sale_json, ["order_key"], outputs=sales.json_sale_outputs),
    "ingest_order_protobuf": Job(sales.ingest_order_protobuf, reject=_reason),
    "order_to_sale_protobuf": Job(sales.order_to_sale_messages, ["order_key"], outputs=sales.protobuf_sale_outputs),
    "sales_ledger": Job(sales.sales_ledger, ["order_id"]),
    "export_order_json": Job(sales.export_order_json),
    "short_trips": Job(trips.short_trips),
    "daily_short_trips": Job(
        trips.daily_short_trips, ["store_id", "window_start"], outputs=trips.daily_trip_outputs),
    "departure_outcomes": Job(trips.departure_outcomes),
    "vehicle_road_time": Job(trips.vehicle_road_time, ["vehicle_id"]),
    "late_trip_records": Job(trips.late_trip_records),
    "hopping_short_trip_counts": Job(trips.hopping_short_trip_counts, ["store_id"]),
    "store_daily_trip_duration": Job(trips.store_daily_trip_duration, ["store_id"]),
    "vehicle_type_trip_counts": Job(trips.vehicle_type_trip_counts),
    "trip_duration_quantiles": Job(trips.trip_duration_quantiles, ["store_id"]),
    "trip_event_times": Job(trips.trip_event_times),
    "conform_fryer_readings": Job(fryers.conform_fryer_readings, reject=_reason),
    "fryer_sessions": Job(fryers.fryer_sessions, ["fryer"]),
    "closed_fryer_sessions": Job(fryers.closed_fryer_sessions, ["fryer"]),
    "open_fryer_sessions": Job(fryers.open_fryer_sessions, ["fryer"]),
    "fryer_daily_session_stats": Job(fryers.fryer_daily_session_stats, ["fryer"]),
    "fryer_temperature_alerts": Job(fryers.fryer_temperature_alerts, ["fryer"]),
    "oil_quality_warnings": Job(fryers.oil_quality_warnings, ["fryer"]),
    "oil_tests_scored": Job(fryers.oil_tests_scored),
    "fit_oil_wear_model": Job(fryers.fit_oil_wear_model),
    "fryer_sessions_replay": Job(fryers.fryer_sessions_replay, ["fryer"], outputs=fryers.replay_outputs),
    "late_fryer_readings": Job(fryers.late_fryer_readings),
}


def run_job(job: Job, spark: SparkSession, tables_dir: str, path: str) -> None:
    """Run a job and write all its outputs, the main one to ``path``."""
    if job.upsert:
        upsert_table(job.run(spark, tables_dir), path, job.keys, job.upsert)
    elif job.outputs is None:
        write_output(job, job.run(spark, tables_dir), path)
    else:
        for name, df in job.outputs(spark, tables_dir).items():
            if name:
                df.write.mode("overwrite").parquet(f"{path}_{name}")
            else:
                _write(job, df, path)


def write_output(job: Job, df: DataFrame, path: str) -> None:
    """Write a job's result to ``path`` (and rejects to ``path + '_quarantine'``).

    Overwriting makes a re-run after a failure leave one copy of the output.
    """
    if job.reject is not None:
        df = materialize(df)  # both outputs read it
        rejected = df.where(job.reject())
        rejected.write.mode("overwrite").parquet(path + "_quarantine")
        df = df.where(~job.reject())
    _write(job, df, path)


def _write(job: Job, df: DataFrame, path: str) -> None:
    if job.keys:
        # The offset splits a key with very many rows over several files.
        order = [*job.keys, *(c for c in df.columns if c == "log_offset")]
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = df.write.mode("overwrite")
    if job.partition_by:
        writer = writer.partitionBy(*job.partition_by)
    writer.parquet(path)
