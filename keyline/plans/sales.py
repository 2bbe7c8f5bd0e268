"""Meal orders turned into sales, ingredient usage and daily totals.

An order holds dishes, each with a price (minor units and a currency) and
ingredients.  Unpaid orders (null payment) become sales with a
single-currency total and allergen notes, see :mod:`keyline.functions.orders`.
Everything here is a projection or a map-side-reduced aggregate; no job
needs a shuffle apart from removing redeliveries and grouping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.orders import allergen_comments, dish_total, resembled_notes
from keyline.functions.times import utc_date
from keyline.session import materialize, run_folder
from keyline.sources.json_orders import decode_orders, encode_orders
from keyline.sources.logs import read_log

SALE_COLUMNS = [
    "log_offset",
    "order_key",
    "user_id",
    "order_id",
    "address_id",
    "total_value",
    "total_currency",
    "comments",
]


def sales(orders: DataFrame, *, key: str = "order_key", keep: tuple[str, ...] = ()) -> DataFrame:
    """Sales for unpaid orders (payment null; an empty string is a payment); columns in ``keep`` pass through."""
    unpaid = orders.where(F.col("payment").isNull())
    dishes = F.col("details.dishes")
    value, currency = dish_total(dishes)
    return unpaid.select(
        "log_offset",
        *keep,
        F.col(key).alias("order_key"),
        "user_id",
        F.col("details.id").alias("order_id"),
        "address_id",
        value.alias("total_value"),
        currency.alias("total_currency"),
        allergen_comments(dishes).alias("comments"),
    )


def ingredients(orders: DataFrame) -> DataFrame:
    """One row per ingredient of each dish, with 0-based positions."""
    dishes = orders.select(
        "log_offset",
        F.col("details.id").alias("order_id"),
        F.col("details.datetime").alias("datetime"),
        F.posexplode("details.dishes").alias("dish_index", "dish"),
    )
    rows = dishes.select(
        "log_offset",
        "order_id",
        "datetime",
        "dish_index",
        "dish",
        F.posexplode("dish.ingredients").alias("ingredient_index", "ing"),
    )
    return rows.select(
        "log_offset",
        "order_id",
        "datetime",
        F.col("dish_index").cast("int").alias("dish_index"),
        F.col("ingredient_index").cast("int").alias("ingredient_index"),
        F.col("dish.name").alias("dish_name"),
        F.col("dish.quantity").alias("dish_quantity"),
        F.col("ing.id").alias("ingredient_id"),
        F.col("ing.name").alias("ingredient_name"),
        F.col("ing.quantity").alias("ingredient_quantity"),
        F.col("ing.unit").alias("unit"),
    )


def daily_usage(orders: DataFrame) -> DataFrame:
    """Quantity used per UTC day, exact ingredient name and unit, and the orders using it."""
    rows = ingredients(orders).select(
        utc_date("datetime").alias("day"),
        "ingredient_name",
        "unit",
        "log_offset",
        (F.col("ingredient_quantity").cast("long") * F.col("dish_quantity").cast("long")).alias("usage"),
    )
    per_order = rows.groupBy("day", "ingredient_name", "unit", "log_offset").agg(F.sum("usage").alias("usage"))
    return per_order.groupBy("day", "ingredient_name", "unit").agg(
        F.sum("usage").cast("long").alias("total_quantity"), F.count(F.lit(1)).alias("orders")
    )


def daily_totals(orders: DataFrame) -> DataFrame:
    """Sales count and revenue per UTC day of the order and currency; day and sale come from one row."""
    unpaid = orders.where(F.col("payment").isNull())
    value, currency = dish_total(F.col("details.dishes"))
    rows = unpaid.select(
        utc_date("details.datetime").alias("day"), value.alias("v"), currency.alias("total_currency")
    )
    return rows.groupBy("day", "total_currency").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("v").cast("long").alias("revenue")
    )


def missed_notes(orders: DataFrame) -> DataFrame:
    """Sales without an allergen note that a differently spelled ingredient calls for, one row per note."""
    unpaid = orders.where(F.col("payment").isNull())
    rows = unpaid.select(
        "log_offset", F.col("details.id").alias("order_id"),
        F.explode(resembled_notes(F.col("details.dishes"))).alias("missed"))
    return rows.select("log_offset", "order_id", "missed.note", "missed.ingredients")


FEEDS = ["table", "json", "protobuf"]


def ledger(feeds: dict[str, DataFrame]) -> DataFrame:
    """The sales of several feeds (sale columns and record_ts, by name) as one table that has no order twice.

    Of sales with one order_id the earliest by record time stays; then the first feed in ``feeds``, then the lowest offset.
    Sales without an order_id, or with an empty one, are never merged.  One hash aggregate per order decides, so an
    order that is delivered very often is reduced before the shuffle.
    """
    rows = [df.select(F.lit(name).alias("feed"), F.lit(k).alias("_rank"), "log_offset", "record_ts", *SALE_COLUMNS[1:])
            for k, (name, df) in enumerate(feeds.items())]
    every = reduce(DataFrame.unionByName, rows)
    named = F.coalesce(F.col("order_id") != "", F.lit(False))
    kept = ["feed", "log_offset", "record_ts", *SALE_COLUMNS[1:]]
    first = every.groupBy(
        F.when(named, F.col("order_id")).alias("_order"),
        F.when(~named, F.struct("feed", "log_offset")).alias("_record"),
    ).agg(F.min_by(F.struct(*kept), F.struct("record_ts", "_rank", "log_offset")).alias("_sale"))
    return first.select("_sale.*")


# Jobs over a folder of log tables.


def order_to_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales from unpaid meal orders."""
    return sales(read_log(spark, tables_dir, "meal_orders", where=F.col("payment").isNull()))


def order_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ingredient of each dish of each order."""
    return ingredients(read_log(spark, tables_dir, "meal_orders")).drop("datetime")


def ingredient_usage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingredient quantities per day, name and unit."""
    return daily_usage(read_log(spark, tables_dir, "meal_orders"))


def daily_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales and revenue per currency."""
    return daily_totals(read_log(spark, tables_dir, "meal_orders", where=F.col("payment").isNull()))


def missed_allergen_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that lack an allergen note because an ingredient is spelled differently."""
    return missed_notes(read_log(spark, tables_dir, "meal_orders", where=F.col("payment").isNull()))


def ingest_order_protobuf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order messages decoded from prefixed Protobuf, with a reason for rejects."""
    from keyline.sources.protobuf_messages import decode_orders as decode_protobuf

    return decode_protobuf(read_log(spark, tables_dir, "order_messages_protobuf")).drop("record_ts")


def ingest_order_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order messages decoded from prefixed JSON, with a reason for rejects."""
    return decode_orders(read_log(spark, tables_dir, "order_messages"))


def order_to_sale_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales from unpaid orders that arrive as JSON messages."""
    decoded = ingest_order_json(spark, tables_dir).where(F.col("reason").isNull())
    return sales(decoded.withColumnRenamed("message_key", "order_key"))


def order_to_sale_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales from unpaid orders that arrive as Protobuf messages."""
    decoded = ingest_order_protobuf(spark, tables_dir).where(F.col("reason").isNull())
    return sales(decoded, key="message_key")


def sales_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of the table, JSON and Protobuf order logs in one ledger, written as one table, no order twice."""
    from keyline.sources.protobuf_messages import decode_orders as decode_protobuf

    kept = ("record_ts",)
    orders = read_log(spark, tables_dir, "meal_orders", where=F.col("payment").isNull())
    json = decode_orders(read_log(spark, tables_dir, "order_messages"), keep=kept)
    protobuf = decode_protobuf(read_log(spark, tables_dir, "order_messages_protobuf"))
    path = run_folder(spark, "sales_ledger")
    ledger(dict(zip(FEEDS, [
        sales(orders, keep=kept),
        *(sales(df.where(F.col("reason").isNull()), key="message_key", keep=kept) for df in (json, protobuf)),
    ]))).write.parquet(path)
    return spark.read.parquet(path)


def json_sale_outputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Sales from JSON messages, and the messages that don't decode with their reason."""
    return _sale_outputs(ingest_order_json(spark, tables_dir))


def protobuf_sale_outputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Sales from Protobuf messages, and the messages that don't decode with their reason."""
    return _sale_outputs(ingest_order_protobuf(spark, tables_dir))


def _sale_outputs(decoded: DataFrame) -> dict[str, DataFrame]:
    decoded = materialize(decoded)  # both outputs read it
    return {
        "": sales(decoded.where(F.col("reason").isNull()), key="message_key"),
        "quarantine": decoded.where(F.col("reason").isNotNull()).select("log_offset", "message_key", "schema_id", "reason"),
    }


def sales_from_avro(spark: SparkSession, path: str) -> DataFrame:
    """Sales from order records stored as Avro files at ``path`` (redeliveries removed)."""
    from keyline.sources.avro_files import read_avro
    from keyline.sources.logs import dedupe_log

    return sales(dedupe_log(read_avro(spark, path)))


def sales_from_protobuf(messages: DataFrame) -> DataFrame:
    """Sales from a log of Protobuf order messages (``log_offset, order_key, message``)."""
    from keyline.sources.protobuf_orders import decode_orders as decode_protobuf

    return sales(decode_protobuf(messages))


def export_order_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meal orders encoded as prefixed JSON messages."""
    return encode_orders(read_log(spark, tables_dir, "meal_orders"))


# SQL (DuckDB) stating the results of the jobs above.

_NOTES_SQL = """
list_filter([
  CASE WHEN list_has_any(names, ['Hazelnuts', 'Almonds', 'Pecans']) THEN '/!\\ warning: this order''s recipes contain tree nuts.' END,
  CASE WHEN list_contains(names, 'chilli') THEN '/!\\ warning: this order''s recipes are very spicy.' END,
  CASE WHEN list_contains(names, 'egg') THEN '/!\\ warning: this order''s recipes contains fresh eggs.' END
], lambda x: x IS NOT NULL)
"""

ORDER_TO_SALE_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM meal_orders WHERE payment IS NULL),
x AS (SELECT *,
        list_distinct(list_transform(details.dishes, lambda d: d.price.currency)) AS cur,
        coalesce(flatten(list_transform(details.dishes, lambda d: list_transform(d.ingredients, lambda i: i.name))), []) AS names,
        coalesce(list_sum(list_transform(details.dishes, lambda d: d.price.value::BIGINT * d.quantity::BIGINT)), 0) AS tot
      FROM o)
SELECT log_offset, order_key, user_id, details.id AS order_id, address_id,
  CASE WHEN len(cur) = 1 THEN tot ELSE 0 END::BIGINT AS total_value,
  CASE WHEN len(cur) = 1 THEN cur[1] ELSE 'Error: Multiple currencies found' END AS total_currency,
  {_NOTES_SQL} AS comments
FROM x
"""

ORDER_INGREDIENTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM meal_orders),
d AS (SELECT log_offset, details.id AS order_id, details.dishes AS dishes,
        unnest(range(len(details.dishes))) AS di FROM o),
i AS (SELECT log_offset, order_id, di, dishes[di + 1] AS dish,
        unnest(range(len(dishes[di + 1].ingredients))) AS ii FROM d)
SELECT log_offset, order_id, di::INTEGER AS dish_index, ii::INTEGER AS ingredient_index,
  dish.name AS dish_name, dish.quantity AS dish_quantity,
  dish.ingredients[ii + 1].id AS ingredient_id, dish.ingredients[ii + 1].name AS ingredient_name,
  dish.ingredients[ii + 1].quantity AS ingredient_quantity, dish.ingredients[ii + 1].unit AS unit
FROM i
"""

MISSED_ALLERGEN_NOTES_SQL = f"""
WITH s AS (SELECT log_offset, order_id, comments FROM ({ORDER_TO_SALE_SQL})),
t(note, term) AS (VALUES
  ('/!\\ warning: this order''s recipes contain tree nuts.', 'hazelnuts'),
  ('/!\\ warning: this order''s recipes contain tree nuts.', 'almonds'),
  ('/!\\ warning: this order''s recipes contain tree nuts.', 'pecans'),
  ('/!\\ warning: this order''s recipes are very spicy.', 'chilli'),
  ('/!\\ warning: this order''s recipes contains fresh eggs.', 'egg')),
i AS (SELECT DISTINCT log_offset, ingredient_name AS name FROM ({ORDER_INGREDIENTS_SQL}))
SELECT log_offset, order_id, note, list_sort(list_distinct(list(name))) AS ingredients
FROM s JOIN i USING (log_offset) JOIN t ON levenshtein(lower(trim(name)), term) <= 1
WHERE NOT list_contains(comments, note) GROUP BY ALL
"""

INGREDIENT_USAGE_DAILY_SQL = f"""
WITH i AS ({ORDER_INGREDIENTS_SQL}),
o AS (SELECT DISTINCT log_offset, timezone('UTC', details.datetime)::DATE AS day FROM meal_orders)
SELECT o.day, ingredient_name, unit,
  sum(ingredient_quantity::BIGINT * dish_quantity::BIGINT)::BIGINT AS total_quantity,
  count(DISTINCT i.log_offset) AS orders
FROM i JOIN o USING (log_offset) GROUP BY ALL
"""

DAILY_SALES_TOTALS_SQL = f"""
WITH s AS ({ORDER_TO_SALE_SQL}),
o AS (SELECT DISTINCT log_offset, timezone('UTC', details.datetime)::DATE AS day FROM meal_orders)
SELECT o.day, total_currency, count(*) AS sales, sum(total_value)::BIGINT AS revenue
FROM s JOIN o USING (log_offset) GROUP BY ALL
"""
