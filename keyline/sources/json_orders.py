"""Orders as registry-prefixed JSON messages: decoding with quarantine, and encoding.

A message is normally a zero byte, a 4-byte big-endian schema id, then the
UTF-8 text of one JSON object; messages without the prefix are read as bare
JSON.  ``details.datetime`` travels as epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.functions.binary import decode_signed, schema_prefix

DISH = (
    "struct<id:string,name:string,quantity:int,price:struct<value:int,currency:string>,"
    "ingredients:array<struct<id:string,name:string,quantity:int,unit:string>>>"
)
ORDER_JSON_SCHEMA = (
    f"user_id string, address_id string, payment string, "
    f"details struct<id:string,datetime:long,dishes:array<{DISH}>>, channel string, _corrupt string"
)
EXPORT_SCHEMA_ID = 7
REQUIRED_FIELDS = ["user_id", "address_id"]


def decode_orders(
    messages: DataFrame, *, value: str = "message", key: str = "message_key", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Decode order messages into typed columns with a rejection reason; columns in ``keep`` pass through.

    reason is null for a good order, else 'null_message', 'bad_utf8',
    'bad_json' (malformed or truncated) or 'missing_field' (no user_id or
    address_id).
    """
    m = F.col(value)
    prefixed = (F.substring(m, 1, 1) == F.unhex(F.lit("00"))) & (F.length(m) >= 5)
    body = F.when(prefixed, F.substring(m, 6, F.length(m))).otherwise(m)
    schema_id = F.when(prefixed, decode_signed(F.substring(m, 2, 4), 4).cast("int"))
    text = body.cast("string")
    parsed = F.from_json(text, ORDER_JSON_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    staged = messages.select(
        "log_offset",
        *keep,
        F.col(key).alias("message_key"),
        schema_id.alias("schema_id"),
        m.isNull().alias("_null"),
        F.is_valid_utf8(text).alias("_utf8"),
        parsed.alias("j"),
    )
    details = F.col("j.details").withField("datetime", F.timestamp_millis(F.col("j.details.datetime")))
    missing = F.lit(False)
    for name in REQUIRED_FIELDS:
        missing = missing | F.col(f"j.{name}").isNull()
    reason = (
        F.when(F.col("_null"), "null_message")
        .when(~F.col("_utf8"), "bad_utf8")
        .when(F.col("j").isNull() | F.col("j._corrupt").isNotNull(), "bad_json")
        .when(missing, "missing_field")
    )
    return staged.select(
        "log_offset",
        *keep,
        "message_key",
        "schema_id",
        F.col("j.user_id").alias("user_id"),
        F.col("j.address_id").alias("address_id"),
        F.col("j.payment").alias("payment"),
        F.when(F.col("j.details").isNotNull(), details).alias("details"),
        reason.alias("reason"),
    )


def encode_orders(orders: DataFrame, *, schema_id: int = EXPORT_SCHEMA_ID, key: str = "order_key") -> DataFrame:
    """Encode decoded orders as prefixed JSON messages (nulls written as JSON null)."""
    details = F.col("details").withField("datetime", F.unix_millis(F.col("details.datetime")))
    body = F.to_json(
        F.struct("user_id", "address_id", "payment", F.when(F.col("details").isNotNull(), details).alias("details")),
        {"ignoreNullFields": "false"},
    )
    return orders.select(
        "log_offset",
        F.col(key).alias("message_key"),
        F.concat(schema_prefix(schema_id), F.encode(body, "UTF-8")).alias("message"),
    )
