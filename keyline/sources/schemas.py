"""Declared schemas of the log tables.

Jobs read a log with the schema it was agreed to have, whatever its files hold: nothing is inferred, a column that an old
segment lacks is null, and one that nobody declared is left out.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_RECORD = "log_partition int, log_offset bigint, record_ts timestamp"
_INGREDIENT = "struct<id: string, name: string, quantity: int, unit: string>"
_DISH = (f"struct<id: string, name: string, quantity: int, price: struct<value: int, currency: string>, "
         f"ingredients: array<{_INGREDIENT}>>")
_TRIP = "trip_id string, vehicle_id string, store_id string, event_ts timestamp, vehicle_type string"

#: Columns of each log after its partition, offset and record time.
LOGS = {
    "ratings": "zone string, score int, user_id string, product_id string",
    "products": "product_key string, product_id string, name string, price float, vendor string, zone string",
    "text_lines": "line_key string, line string",
    "profile_updates": "update_key string, line string",
    "truck_orders": "key_bytes binary, value_bytes binary",
    "meal_orders": "order_key string, user_id string, address_id string, payment string, "
                   f"details struct<id: string, datetime: timestamp, dishes: array<{_DISH}>>",
    "order_messages": "message_key string, message binary",
    "order_messages_protobuf": "message_key string, message binary",
    "departures": _TRIP,
    "arrivals": _TRIP,
    "fryer_readings": "reading_key string, fryer string, store string, temperature int, reading_ts timestamp, "
                      "headers array<struct<key: string, value: binary>>",
}


def log_schema(name: str) -> StructType | None:
    """The declared schema of the log ``name``, or none for other tables."""
    return StructType.fromDDL(f"{_RECORD}, {LOGS[name]}") if name in LOGS else None
