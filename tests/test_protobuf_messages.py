import datetime as dt

import pytest

from keyline.plans import sales
from keyline.sources.protobuf_messages import decode_orders


def _fields(data: bytes) -> list[tuple[int, int | bytes]]:
    """Field numbers and raw values of one encoded message; fails on a truncated one."""
    at, found = 0, []

    def varint():
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        value = varint()
        if tag & 7 == 2:
            if at + value > len(data):
                raise IndexError
            at, value = at + value, data[at:at + value]
        found.append((tag >> 3, value))
    return found


def test_every_message_is_decoded_or_has_a_reason(spark, tables):
    messages = spark.read.parquet(f"{tables}/order_messages_protobuf.parquet").dropDuplicates(["log_offset"]).collect()
    decoded = {r.log_offset: r for r in sales.ingest_order_protobuf(spark, tables).collect()}
    assert len(decoded) == len(messages)
    for m in messages:
        row = decoded[m.log_offset]
        if m.message is None:
            assert row.reason == "null_message"
            continue
        raw = bytes(m.message)
        prefixed = raw[0] == 0
        assert row.schema_id == (int.from_bytes(raw[1:5]) if prefixed else None)
        if row.reason == "bad_protobuf":
            continue
        order = dict(_fields(raw[6:] if prefixed else raw))
        texts = [order.get(number, b"") for number in (1, 2, 3, 5)]
        if row.reason == "bad_utf8":
            assert "�" in raw.decode(errors="replace")
            continue
        assert row.reason is None
        assert [row.user_id, row.address_id, row.payment or "", row.channel or ""] == [text.decode() for text in texts]
        details = _fields(order[4]) if 4 in order else []
        assert [dish.id for dish in (row.details.dishes if row.details else [])] == [
            dict(_fields(value))[1].decode() for number, value in details if number == 3]


def test_message_by_hand(spark):
    # An order made up for the test: 2.000001 s after the epoch, one dish, one ingredient with a unit no schema has.
    ingredient = b"\x12\x03egg" + b"\x18\x05" + b"\x20\x07"
    dish = b"\x18\x02" + b"\x22\x06\x08\x96\x01\x12\x01E" + b"\x2a" + bytes([len(ingredient)]) + ingredient
    stamp = b"\x08\x02\x10\xe8\x07"
    details = b"\x0a\x01d" + b"\x12" + bytes([len(stamp)]) + stamp + b"\x1a" + bytes([len(dish)]) + dish
    order = b"\x0a\x01u" + b"\x22" + bytes([len(details)]) + details + b"\x2a\x03web" + b"\x4a\x05later"
    rows = [(1, b"\0\0\0\0\x0c\0" + order), (2, order), (3, order[:-3]), (4, b"\x0a\x01\xff"), (5, None), (6, b"")]
    df = spark.createDataFrame(rows, "log_offset long, message binary").selectExpr(
        "*", "'k' AS message_key", "timestamp_seconds(0) AS record_ts")
    got = {r.log_offset: r for r in decode_orders(df).collect()}
    assert [got[k].reason for k in range(1, 7)] == [None, None, "bad_protobuf", "bad_utf8", "null_message", None]
    for k, schema in ((1, 12), (2, None)):
        row = got[k]
        assert (row.schema_id, row.user_id, row.address_id, row.payment, row.channel) == (schema, "u", "", None, "web")
        assert row.details.datetime == dt.datetime(1970, 1, 1, 0, 0, 2, 1)
        assert row.details.dishes[0].quantity == 2 and tuple(row.details.dishes[0].price) == (150, "E")
        assert tuple(row.details.dishes[0].ingredients[0]) == ("", "egg", 5, "7")
    assert got[6].details is None
    sold = {r.log_offset: r for r in sales.sales(decode_orders(df).where("reason IS NULL"), key="message_key").collect()}
    assert (sold[1].total_value, sold[1].total_currency, len(sold[1].comments)) == (300, "E", 1)
    assert (sold[6].total_value, sold[6].order_id, sold[6].comments) == (0, None, [])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_has_every_order_once(spark, tables, folder):
    tables = tables.replace("sf0.01", folder)
    times = {}
    feeds = {"table": ("meal_orders", sales.order_to_sale), "json": ("order_messages", sales.order_to_sale_json),
             "protobuf": ("order_messages_protobuf", sales.order_to_sale_messages)}
    best, alone = {}, []
    for rank, (feed, (log, job)) in enumerate(feeds.items()):
        times = {r.log_offset: r.record_ts for r in spark.read.parquet(f"{tables}/{log}.parquet").collect()}
        for r in job(spark, tables).collect():
            row = ((times[r.log_offset], rank, r.log_offset), (feed, r.log_offset, times[r.log_offset], *tuple(r)[1:]))
            if r.order_id:
                best[r.order_id] = min(best.get(r.order_id, row), row, key=lambda x: x[0])
            else:
                alone.append(row)
    want = sorted(repr(row) for _, row in [*best.values(), *alone])
    assert sorted(repr(tuple(r)) for r in sales.sales_ledger(spark, tables).collect()) == want


def test_one_order_in_several_feeds(spark):
    # Sales made up for the test: (offset, second, order).
    def feed(*rows):
        return spark.createDataFrame(rows, "log_offset long, second int, order_id string").selectExpr(
            "log_offset", "timestamp_seconds(second) AS record_ts", "'k' AS order_key", "'u' AS user_id", "order_id",
            "'a' AS address_id", "1L AS total_value", "'EU' AS total_currency", "array('note') AS comments")

    got = sales.ledger({"b": feed((1, 5, "x"), (2, 5, "x"), (3, 1, None), (4, 1, "")),
                        "a": feed((1, 5, "x"), (2, 4, "y"), (3, 1, None), (4, 1, "")), "c": feed((9, 3, "y"))}).collect()
    assert sorted((r.feed, r.log_offset) for r in got) == [
        ("a", 3), ("a", 4), ("b", 1), ("b", 3), ("b", 4), ("c", 9)]


def test_orders_are_decoded_in_small_steps():
    import pandas as pd

    from keyline.sources import protobuf_orders

    messages = pd.DataFrame({"log_offset": range(1200), "order_key": "k", "message": b""})
    steps = [len(rows) for rows in protobuf_orders._decode_batches(iter([messages]))]
    assert sum(steps) == 1200 and max(steps) <= protobuf_orders.STEP_ORDERS
