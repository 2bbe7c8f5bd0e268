"""Order messages in Protobuf as producers send them: registry prefix, timestamps, enums and later fields.

A message is normally a zero byte, a 4-byte big-endian schema id and the message index (a zero byte for the first type of
its schema), then the encoded order; a message without that prefix is read as a bare order.  Layout (proto3)::

    Order       { string user_id = 1; string address_id = 2; string payment = 3; Details details = 4; string channel = 5; }
    Details     { string id = 1; Timestamp datetime = 2; repeated Dish dishes = 3; }
    Dish        { string id = 1; string name = 2; int32 quantity = 3; Price price = 4;
                  repeated Ingredient ingredients = 5; }
    Price       { int32 value = 1; string currency = 2; }
    Ingredient  { string id = 1; string name = 2; int32 quantity = 3; Unit unit = 4; }   enum Unit { g; l; cl; ml; }

``channel`` came with a later schema; orders of the first one have none.  Fields that no schema here has are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.functions.binary import decode_signed
from keyline.sources.json_orders import DISH
from keyline.sources.protobuf_orders import STEP_ORDERS, message_class

FIELDS = {
    "Order": [("user_id", 1, "string"), ("address_id", 2, "string"), ("payment", 3, "string"), ("details", 4, "Details"),
              ("channel", 5, "string")],
    "Details": [("id", 1, "string"), ("datetime", 2, "Timestamp"), ("dishes", 3, "Dish*")],
    "Timestamp": [("seconds", 1, "int64"), ("nanos", 2, "int32")],
    "Dish": [("id", 1, "string"), ("name", 2, "string"), ("quantity", 3, "int32"), ("price", 4, "Price"),
             ("ingredients", 5, "Ingredient*")],
    "Price": [("value", 1, "int32"), ("currency", 2, "string")],
    "Ingredient": [("id", 1, "string"), ("name", 2, "string"), ("quantity", 3, "int32"), ("unit", 4, "Unit")],
}
UNITS = ["g", "l", "cl", "ml"]
ORDER = (f"user_id string, address_id string, payment string, channel string, "
         f"details struct<id: string, datetime: long, dishes: array<{DISH}>>, reason string")


def _order(msg) -> tuple:
    details = None
    if msg.HasField("details"):
        d = msg.details
        details = {
            "id": d.id,
            "datetime": d.datetime.seconds * 1_000_000 + d.datetime.nanos // 1000 if d.HasField("datetime") else None,
            "dishes": [{
                "id": dish.id, "name": dish.name, "quantity": dish.quantity,
                "price": {"value": dish.price.value, "currency": dish.price.currency} if dish.HasField("price") else None,
                "ingredients": [{
                    "id": i.id, "name": i.name, "quantity": i.quantity,
                    "unit": UNITS[i.unit] if 0 <= i.unit < len(UNITS) else str(i.unit),
                } for i in dish.ingredients],
            } for dish in d.dishes],
        }
    return msg.user_id, msg.address_id, msg.payment or None, msg.channel or None, details, None


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from google.protobuf.message import DecodeError

    Order = message_class(FIELDS, "Order", enums={"Unit": UNITS})
    RawOrder = message_class(FIELDS, "Order", enums={"Unit": UNITS}, text="bytes")

    def decode(body) -> tuple:
        if body is None:
            return (None,) * 5 + ("null_message",)
        try:
            return _order(Order.FromString(bytes(body)))
        except DecodeError:
            pass
        try:  # is only a text wrong?
            RawOrder.FromString(bytes(body))
        except DecodeError:
            return (None,) * 5 + ("bad_protobuf",)
        return (None,) * 5 + ("bad_utf8",)

    names = ["user_id", "address_id", "payment", "channel", "details", "reason"]
    for batch in (batch[start:start + STEP_ORDERS] for batch in batches for start in range(0, len(batch), STEP_ORDERS)):
        found = pd.DataFrame([decode(body) for body in batch["body"]], columns=names, dtype=object)
        yield pd.concat([batch.drop(columns="body").reset_index(drop=True), found], axis=1)


def decode_orders(messages: DataFrame, *, value: str = "message", key: str = "message_key") -> DataFrame:
    """Decode Protobuf order messages into typed columns with a rejection reason.

    reason is null for a decoded order, else 'null_message', 'bad_utf8' or 'bad_protobuf' (malformed or truncated); one bad
    message costs only itself.  Default values aren't on the wire, so a payment that is empty reads as null (unpaid), as
    does one that is missing.  A unit that the schema doesn't have is its number as text.
    """
    m = F.col(value)
    prefixed = (F.substring(m, 1, 1) == F.unhex(F.lit("00"))) & (F.length(m) >= 6)
    # The schema id travels as text, as pandas has no nullable integers by default.
    rows = messages.select(
        "log_offset", F.unix_micros("record_ts").alias("record_us"), F.col(key).alias("message_key"),
        F.when(prefixed, decode_signed(F.substring(m, 2, 4), 4).cast("int")).cast("string").alias("schema_id"),
        F.when(prefixed, F.substring(m, 7, F.length(m))).otherwise(m).alias("body"),
    )
    decoded = rows.mapInPandas(
        _decode, f"log_offset long, record_us long, message_key string, schema_id string, {ORDER}")
    details = F.col("details").withField("datetime", F.timestamp_micros("details.datetime"))
    return decoded.select(
        "log_offset", F.timestamp_micros("record_us").alias("record_ts"), "message_key",
        F.col("schema_id").cast("int").alias("schema_id"), "user_id", "address_id", "payment",
        "channel", F.when(F.col("details").isNotNull(), details).alias("details"), "reason")
