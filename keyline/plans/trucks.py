"""Street-food truck orders in binary wire form.

The key is the order number as a 4-byte big-endian signed int and the value
the item count as a 2-byte big-endian signed short.  Order number -1 marks an
order in error, which is routed to its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyline.functions.binary import decode_signed, encode_long
from keyline.functions.orders import truck_message
from keyline.session import materialize
from keyline.sources.logs import read_log

ERROR_ORDER = -1


def decode(orders: DataFrame) -> DataFrame:
    """Typed columns and a rejection reason for every record.

    reason is null when both fields decode; else the first of 'null_key',
    'bad_key_length', 'null_value' and 'bad_value_length'.
    """
    k, v = F.col("key_bytes"), F.col("value_bytes")
    reason = (
        F.when(k.isNull(), "null_key")
        .when(F.length(k) != 4, "bad_key_length")
        .when(v.isNull(), "null_value")
        .when(F.length(v) != 2, "bad_value_length")
    )
    return orders.select(
        "log_offset",
        "record_ts",
        decode_signed(k, 4).cast("int").alias("order_number"),
        decode_signed(v, 2).cast("smallint").alias("item_count"),
        reason.alias("reason"),
    )


def route(decoded: DataFrame) -> DataFrame:
    """Accepted orders with their route and notification text."""
    ok = decoded.where(F.col("reason").isNull())
    return ok.select(
        "log_offset",
        F.col("order_number").cast("long").alias("order_number"),
        F.when(F.col("order_number") == ERROR_ORDER, "error").otherwise("notification").alias("route"),
        truck_message(F.col("order_number"), F.col("item_count")).alias("message"),
    )


def observe_routes(decoded: DataFrame, observation: Observation) -> DataFrame:
    """Attach record counts per route as metrics; the rows pass unchanged."""
    is_ok = F.col("reason").isNull()
    is_error = is_ok & (F.col("order_number") == ERROR_ORDER)
    return decoded.observe(
        observation,
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(is_ok & ~is_error, 1)).alias("notifications"),
        F.count(F.when(is_error, 1)).alias("errors"),
        F.count(F.when(~is_ok, 1)).alias("rejected"),
    )


def hourly_items(decoded: DataFrame) -> DataFrame:
    """Orders and items per UTC hour of record time and route."""
    ok = decoded.where(F.col("reason").isNull())
    agg = ok.groupBy(
        F.window("record_ts", "1 hour").alias("w"),
        F.when(F.col("order_number") == ERROR_ORDER, "error").otherwise("notification").alias("route"),
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("item_count").cast("long")).alias("items"))
    return agg.select(F.col("w.start").alias("window_start"), "route", "orders", "items")


def encode(routed: DataFrame) -> DataFrame:
    """Routed messages on the wire: 8-byte big-endian long key, UTF-8 text value."""
    return routed.select(
        "log_offset",
        "route",
        encode_long(F.col("order_number")).alias("key_bytes"),
        F.encode(F.col("message"), "UTF-8").alias("value_bytes"),
    )


# Jobs over a folder of log tables.


def ingest_truck_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The binary order log as typed columns with a rejection reason."""
    return decode(read_log(spark, tables_dir, "truck_orders"))


def order_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted orders, formatted and routed."""
    return route(decode(read_log(spark, tables_dir, "truck_orders")))


def routing_outputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Routed orders, the records that don't decode, and how many records went to each output."""
    decoded = materialize(decode(read_log(spark, tables_dir, "truck_orders")))  # all three outputs read it
    output = F.when(F.col("reason").isNotNull(), "quarantine").when(F.col("order_number") == ERROR_ORDER, "error") \
        .otherwise("notification")
    return {
        "": route(decoded),
        "quarantine": decoded.where(F.col("reason").isNotNull()),
        "counts": decoded.groupBy(output.alias("output")).agg(F.count(F.lit(1)).alias("records")),
    }


def truck_items_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and items per hour and route."""
    return hourly_items(decode(read_log(spark, tables_dir, "truck_orders")))


def export_truck_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed orders encoded back to the wire."""
    return encode(order_routing(spark, tables_dir))


def observe_truck_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the log while counting records per route as metrics.

    The routed rows go to Spark's ``noop`` sink here; :func:`routing_outputs`
    has what a deployment writes.  The metrics come back as one row.
    """
    obs = Observation("truck_routes")
    decoded = observe_routes(decode(read_log(spark, tables_dir, "truck_orders")), obs)
    route(decoded).write.format("noop").mode("overwrite").save()
    m = obs.get
    return spark.createDataFrame(
        [(m["records"], m["notifications"], m["errors"], m["rejected"])],
        "records long, notifications long, errors long, rejected long",
    )


# SQL (DuckDB) stating the results of the jobs above.

_DECODED_SQL = """
WITH t AS (SELECT DISTINCT * FROM truck_orders)
SELECT log_offset, record_ts,
  CASE WHEN octet_length(key_bytes) = 4 THEN
    (CASE WHEN ('0x' || hex(key_bytes))::BIGINT >= 2147483648 THEN ('0x' || hex(key_bytes))::BIGINT - 4294967296
          ELSE ('0x' || hex(key_bytes))::BIGINT END)::INTEGER END AS order_number,
  CASE WHEN octet_length(value_bytes) = 2 THEN
    (CASE WHEN ('0x' || hex(value_bytes))::BIGINT >= 32768 THEN ('0x' || hex(value_bytes))::BIGINT - 65536
          ELSE ('0x' || hex(value_bytes))::BIGINT END)::SMALLINT END AS item_count,
  CASE WHEN key_bytes IS NULL THEN 'null_key'
       WHEN octet_length(key_bytes) <> 4 THEN 'bad_key_length'
       WHEN value_bytes IS NULL THEN 'null_value'
       WHEN octet_length(value_bytes) <> 2 THEN 'bad_value_length' END AS reason
FROM t
"""

INGEST_TRUCK_ORDERS_SQL = _DECODED_SQL

ORDER_ROUTING_SQL = f"""
SELECT log_offset, order_number::BIGINT AS order_number,
  CASE WHEN order_number = -1 THEN 'error' ELSE 'notification' END AS route,
  'Processing the order: ORDER-' || order_number::VARCHAR || ', preparing ' || item_count::VARCHAR || ' items' AS message
FROM ({_DECODED_SQL}) WHERE reason IS NULL
"""

# The job that starts at the log's latest position on 2026-03-15.
ORDER_ROUTING_FROM_LATEST_SQL = f"""
SELECT * FROM ({ORDER_ROUTING_SQL})
WHERE log_offset > coalesce((SELECT max(log_offset) FROM truck_orders WHERE record_ts < TIMESTAMPTZ '2026-03-15 00:00:00+00'), -1)
"""

TRUCK_ITEMS_HOURLY_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', record_ts)) AS window_start,
  CASE WHEN order_number = -1 THEN 'error' ELSE 'notification' END AS route,
  count(*) AS orders, sum(item_count)::BIGINT AS items
FROM ({_DECODED_SQL}) WHERE reason IS NULL GROUP BY ALL
"""

OBSERVE_TRUCK_ORDERS_SQL = f"""
SELECT count(*) AS records,
  count(*) FILTER (WHERE reason IS NULL AND order_number <> -1) AS notifications,
  count(*) FILTER (WHERE reason IS NULL AND order_number = -1) AS errors,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM ({_DECODED_SQL})
"""
