"""Product catalogue: validating updates, the current table, versions, vendors.

The catalogue arrives as an update log keyed by ``product_key``.  A record
whose payload is entirely null is a tombstone (a delete).  A null ``price``,
``vendor`` or ``zone`` means the field was absent and takes its declared
default; a record without ``product_id`` or ``name`` is invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.ordered import Blocks, balanced_blocks
from keyline.operators.tables import latest_per_key, with_validity
from keyline.sources.logs import read_log, read_table

# Declared defaults of the optional product fields.
PRICE_DEFAULT = 0.0
VENDOR_DEFAULT = "?"
ZONE_DEFAULT = "europe-est"

PAYLOAD = ["product_id", "name", "price", "vendor", "zone"]
TABLE_STATUSES = ("ok", "tombstone")


def conform(products: DataFrame) -> DataFrame:
    """Give each product record a status and fill defaults in valid records.

    status is the first that applies of 'no_key', 'tombstone', 'invalid' and
    'ok'.  Values are never trimmed or re-cased.
    """
    c = F.col
    all_null = c("product_id").isNull() & c("name").isNull() & c("price").isNull() & c(
        "vendor"
    ).isNull() & c("zone").isNull()
    status = (
        F.when(c("product_key").isNull(), "no_key")
        .when(all_null, "tombstone")
        .when(c("product_id").isNull() | c("name").isNull(), "invalid")
        .otherwise("ok")
    )
    ok = status == "ok"
    return products.select(
        "log_offset",
        "record_ts",
        "product_key",
        "product_id",
        "name",
        F.when(ok, F.coalesce(c("price"), F.lit(PRICE_DEFAULT).cast("float"))).otherwise(c("price")).alias("price"),
        F.when(ok, F.coalesce(c("vendor"), F.lit(VENDOR_DEFAULT))).otherwise(c("vendor")).alias("vendor"),
        F.when(ok, F.coalesce(c("zone"), F.lit(ZONE_DEFAULT))).otherwise(c("zone")).alias("zone"),
        status.alias("status"),
    )


def table_records(conformed: DataFrame) -> DataFrame:
    """The records that change the table: upserts ('ok') and deletes ('tombstone')."""
    return conformed.where(F.col("status").isin(*TABLE_STATUSES))


def current_table(conformed: DataFrame) -> DataFrame:
    """The product table: per key the record with the highest offset, unless it deletes."""
    latest = latest_per_key(
        table_records(conformed).select("product_key", *PAYLOAD, "log_offset", "status"),
        ["product_key"],
        ["log_offset"],
    )
    return latest.where(F.col("status") == "ok").select("product_key", *PAYLOAD, "log_offset")


def versions(conformed: DataFrame, *, block_ms: Blocks = 86_400_000) -> DataFrame:
    """Version history: each valid record with the interval until the key's next record."""
    rec = table_records(conformed).select("product_key", "log_offset", *PAYLOAD, "record_ts", "status")
    timed = with_validity(rec, "product_key", "record_ts", "log_offset", block_ms=block_ms)
    return timed.where(F.col("status") == "ok").select(
        "product_key", "log_offset", *PAYLOAD, "valid_from", "valid_to"
    )


def products_per_vendor(conformed: DataFrame) -> DataFrame:
    """Current products per vendor; a vendor whose count fell to zero stays at 0."""
    current = current_table(conformed).groupBy("vendor").agg(F.count(F.lit(1)).alias("products"))
    ever = table_records(conformed).where(F.col("status") == "ok").select("vendor").distinct()
    return ever.join(current, "vendor", "left").select(
        "vendor", F.coalesce(F.col("products"), F.lit(0)).cast("long").alias("products")
    )


def conformed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_log(spark, tables_dir, "products"))


# Jobs over a folder of log tables.


def conform_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate product updates and fill defaults; the status marks rejects."""
    return conformed_log(spark, tables_dir).select(
        "log_offset", "product_key", *PAYLOAD, "status"
    )


def product_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current product table from the update log."""
    return current_table(conformed_log(spark, tables_dir))


def product_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product version history with validity intervals, for as-of lookups."""
    block = balanced_blocks(read_table(spark, tables_dir, "products"), "record_ts")
    return versions(conformed_log(spark, tables_dir), block_ms=block)


def vendor_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current products per vendor, keeping vendors at zero."""
    return products_per_vendor(conformed_log(spark, tables_dir))


# SQL (DuckDB, tables registered as views under their names) that
# states the result of each job above; tests compare the jobs with it.

_CONFORMED_SQL = """
WITH p AS (SELECT DISTINCT * FROM products),
s AS (
  SELECT *, CASE
    WHEN product_key IS NULL THEN 'no_key'
    WHEN product_id IS NULL AND name IS NULL AND price IS NULL AND vendor IS NULL AND zone IS NULL THEN 'tombstone'
    WHEN product_id IS NULL OR name IS NULL THEN 'invalid'
    ELSE 'ok' END AS status
  FROM p)
SELECT log_offset, record_ts, product_key, product_id, name,
  CASE WHEN status = 'ok' THEN coalesce(price, 0.0::FLOAT) ELSE price END AS price,
  CASE WHEN status = 'ok' THEN coalesce(vendor, '?') ELSE vendor END AS vendor,
  CASE WHEN status = 'ok' THEN coalesce(zone, 'europe-est') ELSE zone END AS zone,
  status
FROM s
"""

CONFORM_PRODUCTS_SQL = f"""
SELECT log_offset, product_key, product_id, name, price, vendor, zone, status FROM ({_CONFORMED_SQL})
"""

PRODUCT_TABLE_SQL = f"""
WITH c AS ({_CONFORMED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY log_offset DESC) AS rn
      FROM c WHERE status IN ('ok', 'tombstone'))
SELECT product_key, product_id, name, price, vendor, zone, log_offset FROM r
WHERE rn = 1 AND status = 'ok'
"""

PRODUCT_VERSIONS_SQL = f"""
WITH c AS ({_CONFORMED_SQL}),
r AS (SELECT *, lead(record_ts) OVER (PARTITION BY product_key ORDER BY record_ts, log_offset) AS valid_to
      FROM c WHERE status IN ('ok', 'tombstone'))
SELECT product_key, log_offset, product_id, name, price, vendor, zone, record_ts AS valid_from, valid_to
FROM r WHERE status = 'ok'
"""

PRODUCTS_PER_VENDOR_SQL = f"""
WITH c AS ({_CONFORMED_SQL}),
t AS ({PRODUCT_TABLE_SQL}),
ever AS (SELECT DISTINCT vendor FROM c WHERE status = 'ok')
SELECT e.vendor, (SELECT count(*) FROM t WHERE t.vendor = e.vendor)::BIGINT AS products FROM ever e
"""
