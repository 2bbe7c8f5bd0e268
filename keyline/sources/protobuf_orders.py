"""Orders as Protobuf messages.

Spark's own Protobuf functions need a jar that is not always deployed, so
messages are encoded and decoded with the ``protobuf`` Python package inside
``mapInArrow`` and ``mapInPandas``: Spark partitions the work and moves rows in Arrow batches,
and each task only converts its own messages.

Message layout (proto3)::

    Order       { string user_id = 1; string address_id = 2; string payment = 3; Details details = 4; }
    Details     { string id = 1; int64 datetime_ms = 2; repeated Dish dishes = 3; }
    Dish        { string id = 1; string name = 2; int32 quantity = 3; Price price = 4;
                  repeated Ingredient ingredients = 5; }
    Price       { int32 value = 1; string currency = 2; }
    Ingredient  { string id = 1; string name = 2; int32 quantity = 3; string unit = 4; }

proto3 has no null strings: an unset ``payment`` decodes as empty, and an
empty payment is read back as null (unpaid).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.sources.json_orders import DISH

#: Orders held as Python objects at once, as they take far more memory than their messages.
STEP_ORDERS = 500

DECODED_SCHEMA = (
    "log_offset long, order_key string, user_id string, address_id string, payment string, "
    f"details struct<id:string,datetime:long,dishes:array<{DISH}>>"
)

_FIELDS = {
    "Order": [("user_id", 1, "string"), ("address_id", 2, "string"), ("payment", 3, "string"), ("details", 4, "Details")],
    "Details": [("id", 1, "string"), ("datetime_ms", 2, "int64"), ("dishes", 3, "Dish*")],
    "Dish": [("id", 1, "string"), ("name", 2, "string"), ("quantity", 3, "int32"), ("price", 4, "Price"),
             ("ingredients", 5, "Ingredient*")],
    "Price": [("value", 1, "int32"), ("currency", 2, "string")],
    "Ingredient": [("id", 1, "string"), ("name", 2, "string"), ("quantity", 3, "int32"), ("unit", 4, "string")],
}


def message_class(fields: dict[str, list[tuple[str, int, str]]], root: str, *, enums: dict[str, list[str]] | None = None,
                  text: str = "string"):
    """Build the message class ``root`` from field lists (name, number, type; ``*`` behind a type repeats it).

    ``enums`` has the values of each enum type, numbered from 0.  Texts are read as ``text``, "string" or "bytes".
    """
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fd = descriptor_pb2.FileDescriptorProto(name="keyline_order.proto", package="keyline", syntax="proto3")
    kinds = descriptor_pb2.FieldDescriptorProto
    scalar = {
        "string": kinds.TYPE_BYTES if text == "bytes" else kinds.TYPE_STRING,
        "int32": kinds.TYPE_INT32,
        "int64": kinds.TYPE_INT64,
    }
    for name, values in (enums or {}).items():
        fd.enum_type.add(name=name).value.extend(
            descriptor_pb2.EnumValueDescriptorProto(name=value, number=k) for k, value in enumerate(values))
    for msg, own in fields.items():
        m = fd.message_type.add(name=msg)
        for name, number, kind in own:
            f = m.field.add(name=name, number=number)
            f.label = kinds.LABEL_REPEATED if kind.endswith("*") else kinds.LABEL_OPTIONAL
            kind = kind.rstrip("*")
            if kind in scalar:
                f.type = scalar[kind]
            else:
                f.type = kinds.TYPE_ENUM if kind in (enums or {}) else kinds.TYPE_MESSAGE
                f.type_name = f".keyline.{kind}"
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fd)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(f"keyline.{root}"))


def order_message_class():
    """The ``Order`` message class."""
    return message_class(_FIELDS, "Order")


def _seq(v):
    return [] if v is None else list(v)


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    Order = order_message_class()
    for rows in (batch.slice(start, STEP_ORDERS) for batch in batches for start in range(0, len(batch), STEP_ORDERS)):
        out = []
        for row in rows.to_pylist():
            msg = Order(user_id=row["user_id"] or "", address_id=row["address_id"] or "", payment=row["payment"] or "")
            d = row["details"]
            if d is not None:
                msg.details.id = d["id"] or ""
                msg.details.datetime_ms = int(d["datetime"]) if d["datetime"] is not None else 0
                for dish in _seq(d["dishes"]):
                    x = msg.details.dishes.add(id=dish["id"] or "", name=dish["name"] or "", quantity=dish["quantity"] or 0)
                    if dish["price"] is not None:
                        x.price.value = dish["price"]["value"] or 0
                        x.price.currency = dish["price"]["currency"] or ""
                    for ing in _seq(dish["ingredients"]):
                        x.ingredients.add(id=ing["id"] or "", name=ing["name"] or "", quantity=ing["quantity"] or 0,
                                          unit=ing["unit"] or "")
            out.append(msg.SerializeToString())
        yield pa.record_batch([rows["log_offset"], rows["order_key"], pa.array(out, pa.binary())],
                              names=["log_offset", "order_key", "message"])


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    Order = order_message_class()
    for pdf in (batch[start:start + STEP_ORDERS] for batch in batches for start in range(0, len(batch), STEP_ORDERS)):
        rows = []
        for off, key, raw in zip(pdf["log_offset"], pdf["order_key"], pdf["message"]):
            msg = Order.FromString(bytes(raw))
            details = None
            if msg.HasField("details"):
                details = {
                    "id": msg.details.id,
                    "datetime": msg.details.datetime_ms,
                    "dishes": [
                        {
                            "id": x.id, "name": x.name, "quantity": x.quantity,
                            "price": {"value": x.price.value, "currency": x.price.currency},
                            "ingredients": [
                                {"id": i.id, "name": i.name, "quantity": i.quantity, "unit": i.unit} for i in x.ingredients
                            ],
                        }
                        for x in msg.details.dishes
                    ],
                }
            rows.append((off, key, msg.user_id, msg.address_id, msg.payment or None, details))
        yield pd.DataFrame(rows, columns=["log_offset", "order_key", "user_id", "address_id", "payment", "details"])


def encode_orders(orders: DataFrame) -> DataFrame:
    """``log_offset, order_key, message`` with each order as a Protobuf message."""
    prepared = orders.select(
        "log_offset", "order_key", "user_id", "address_id", "payment",
        F.col("details").withField("datetime", F.unix_millis("details.datetime")).alias("details"),
    )
    return prepared.mapInArrow(_encode_batches, "log_offset long, order_key string, message binary")


def decode_orders(messages: DataFrame) -> DataFrame:
    """Decode Protobuf order messages back into the order columns."""
    decoded = messages.select("log_offset", "order_key", "message").mapInPandas(_decode_batches, DECODED_SCHEMA)
    return decoded.withColumn(
        "details", F.col("details").withField("datetime", F.timestamp_millis(F.col("details.datetime")))
    )
