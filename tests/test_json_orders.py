import json


from keyline.plans import sales
from keyline.sources.json_orders import decode_orders


def test_export_round_trip(spark, tables):
    exported = sales.export_order_json(spark, tables)
    back = decode_orders(exported).collect()
    orig = {r.log_offset: r for r in spark.read.parquet(f"{tables}/meal_orders.parquet").collect()}
    assert len(back) == len(orig)
    for r in back:
        o = orig[r.log_offset]
        assert r.reason is None and r.schema_id == 7
        assert (r.user_id, r.address_id, r.payment) == (o.user_id, o.address_id, o.payment)
        assert r.details == o.details
    raw = exported.first().message
    assert bytes(raw[:5]) == bytes.fromhex("0000000007")
    doc = json.loads(bytes(raw[5:]).decode("utf-8"))
    assert "payment" in doc


def test_decode_matches_python(spark, tables):
    msgs = spark.read.parquet(f"{tables}/order_messages.parquet").dropDuplicates(["log_offset"])
    got = {r.log_offset: r for r in decode_orders(msgs).collect()}
    for m in msgs.collect():
        g = got[m.log_offset]
        if m.message is None:
            assert g.reason == "null_message"
            continue
        raw = bytes(m.message)
        body = raw[5:] if raw[:1] == b"\x00" and len(raw) >= 5 else raw
        try:
            doc = json.loads(body.decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            assert g.reason in ("bad_json", "bad_utf8")
            continue
        if doc.get("user_id") is None or doc.get("address_id") is None:
            assert g.reason == "missing_field"
            continue
        assert g.reason is None
        assert (g.user_id, g.address_id, g.payment) == (doc["user_id"], doc["address_id"], doc.get("payment"))
        if raw[:1] == b"\x00":
            assert g.schema_id == int.from_bytes(raw[1:5], "big")
        dishes = (doc.get("details") or {}).get("dishes") or []
        assert len(g.details.dishes if g.details else []) == len(dishes)


def test_json_sales_agree_with_decoded_rule(spark, tables):
    js = {r.log_offset: r for r in sales.order_to_sale_json(spark, tables).collect()}
    decoded = sales.ingest_order_json(spark, tables).where("reason IS NULL AND payment IS NULL")
    assert set(js) == {r.log_offset for r in decoded.collect()}
    for r in js.values():
        assert r.total_currency is not None and isinstance(r.comments, list)


def test_bad_messages(spark):
    # Messages made up for the test: a truncated one, one with a renamed field, bad UTF-8.
    rows = [
        (1, "k", bytes.fromhex("0000000007") + b'{"user_id": "u", "address_id": "a", "det'),
        (2, "k", bytes.fromhex("0000000008") + b'{"user_id": "u", "addressId": "a"}'),
        (3, "k", b'{"user_id": "u\xff", "address_id": "a"}'),
        (4, "k", None),
        (5, "k", b'{"user_id": "u", "address_id": "a", "payment": null}'),
    ]
    df = spark.createDataFrame(rows, "log_offset long, message_key string, message binary")
    got = {r.log_offset: r for r in decode_orders(df).collect()}
    assert [got[i].reason for i in range(1, 6)] == ["bad_json", "missing_field", "bad_utf8", "null_message", None]
    assert got[5].schema_id is None and got[5].details is None
    sale = sales.sales(decode_orders(df).where("reason IS NULL").withColumnRenamed("message_key", "order_key")).first()
    assert (sale.order_id, sale.total_value, sale.total_currency, sale.comments) == (
        None, 0, "Error: Multiple currencies found", [])
