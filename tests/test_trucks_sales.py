import pytest

from keyline.plans import sales, trucks
from tests.helpers import assert_same_rows

CASES = [
    (trucks.ingest_truck_orders, trucks.INGEST_TRUCK_ORDERS_SQL),
    (trucks.order_routing, trucks.ORDER_ROUTING_SQL),
    (trucks.truck_items_hourly, trucks.TRUCK_ITEMS_HOURLY_SQL),
    (trucks.observe_truck_orders, trucks.OBSERVE_TRUCK_ORDERS_SQL),
    (sales.order_to_sale, sales.ORDER_TO_SALE_SQL),
    (sales.order_ingredients, sales.ORDER_INGREDIENTS_SQL),
    (sales.ingredient_usage_daily, sales.INGREDIENT_USAGE_DAILY_SQL),
    (sales.missed_allergen_notes, sales.MISSED_ALLERGEN_NOTES_SQL),
    (sales.daily_sales_totals, sales.DAILY_SALES_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


def test_binary_examples(spark):
    df = spark.createDataFrame(
        [
            (1, bytes.fromhex("FFFFFFFF"), bytes.fromhex("0000")),
            (2, bytes.fromhex("00BC614E"), bytes.fromhex("0007")),
            (3, bytes.fromhex("00000001"), bytes.fromhex("FFFD")),
            (4, None, bytes.fromhex("0001")),
            (5, bytes.fromhex("000001"), bytes.fromhex("0001")),
            (6, bytes.fromhex("00000001"), None),
            (7, bytes.fromhex("00000001"), bytes.fromhex("000001")),
        ],
        "log_offset long, key_bytes binary, value_bytes binary",
    ).selectExpr("*", "timestamp'2026-03-01 00:00:00' AS record_ts")
    dec = {r.log_offset: r for r in trucks.decode(df).collect()}
    assert (dec[1].order_number, dec[1].item_count, dec[1].reason) == (-1, 0, None)
    assert (dec[2].order_number, dec[2].item_count) == (12345678, 7)
    assert dec[3].item_count == -3
    assert [dec[i].reason for i in (4, 5, 6, 7)] == ["null_key", "bad_key_length", "null_value", "bad_value_length"]
    routed = {r.log_offset: r for r in trucks.route(trucks.decode(df)).collect()}
    assert routed[1].message == "Processing the order: ORDER--1, preparing 0 items"
    assert routed[1].route == "error" and routed[2].route == "notification"
    wire = {r.log_offset: r for r in trucks.encode(trucks.route(trucks.decode(df))).collect()}
    assert bytes(wire[1].key_bytes) == bytes.fromhex("FFFFFFFFFFFFFFFF")
    assert bytes(wire[2].key_bytes) == (12345678).to_bytes(8, "big")
    assert bytes(wire[3].value_bytes).decode() == "Processing the order: ORDER-1, preparing -3 items"


def test_sale_rules(spark):
    def dish(name, qty, value, cur, ings):
        return (name, name, qty, (value, cur), [(i, i, 1, "g") for i in ings])

    rows = [
        (1, [dish("a", 2, 300, "EU", ["egg", "chilli"]), dish("b", 1, 150, "EU", ["Pecans"])]),
        (2, [dish("a", 1, 300, "EU", ["Egg", "pecans"]), dish("b", 1, 150, "USD", [])]),
        (3, []),
    ]
    schema = (
        "log_offset long, dishes array<struct<id:string,name:string,quantity:int,"
        "price:struct<value:int,currency:string>,"
        "ingredients:array<struct<id:string,name:string,quantity:int,unit:string>>>>"
    )
    df = spark.createDataFrame(rows, schema).selectExpr(
        "log_offset", "'k' AS order_key", "'u' AS user_id", "'addr' AS address_id",
        "CAST(NULL AS STRING) AS payment",
        "named_struct('id', 'o', 'datetime', timestamp'2026-03-01 00:00:00', 'dishes', dishes) AS details",
    )
    got = {r.log_offset: r for r in sales.sales(df).collect()}
    assert (got[1].total_value, got[1].total_currency) == (750, "EU")
    assert got[1].comments == [
        "/!\\ warning: this order's recipes contain tree nuts.",
        "/!\\ warning: this order's recipes are very spicy.",
        "/!\\ warning: this order's recipes contains fresh eggs.",
    ]
    assert (got[2].total_value, got[2].total_currency, got[2].comments) == (0, "Error: Multiple currencies found", [])
    assert (got[3].total_value, got[3].total_currency) == (0, "Error: Multiple currencies found")


def test_export_round_trip_whole_table(spark, tables):
    routed = {r.log_offset: r for r in trucks.order_routing(spark, tables).collect()}
    wire = trucks.export_truck_orders(spark, tables).collect()
    assert len(wire) == len(routed)
    for w in wire:
        r = routed[w.log_offset]
        assert int.from_bytes(bytes(w.key_bytes), "big", signed=True) == r.order_number
        assert len(w.key_bytes) == 8
        assert bytes(w.value_bytes).decode("utf-8") == r.message
        assert w.route == r.route


def test_json_and_table_forms_agree(spark, tables):
    from keyline.sources.json_orders import decode_orders

    decoded = decode_orders(sales.export_order_json(spark, tables)).withColumnRenamed("message_key", "order_key")
    got, want = (sorted(map(repr, rows.collect())) for rows in (sales.sales(decoded), sales.order_to_sale(spark, tables)))
    assert want and got == want


def test_observing_leaves_routing_unchanged(spark, tables):
    from pyspark.sql import Observation

    from keyline.sources.logs import read_log

    obs = Observation("routes")
    decoded = trucks.decode(read_log(spark, tables, "truck_orders"))
    observed = sorted(map(repr, trucks.route(trucks.observe_routes(decoded, obs)).collect()))
    assert observed == sorted(map(repr, trucks.order_routing(spark, tables).collect()))
    m = obs.get
    assert m["records"] == m["notifications"] + m["errors"] + m["rejected"]
    assert m["notifications"] + m["errors"] == len(observed)


def test_notes_missed_by_spelling(spark):
    names = [["almond", "hazelnuts", "Walnuts", None], ["Egg"], ["egg "], ["Egg", "egg"], ["chili", "chili", "Chilly"], []]
    dish = "struct<price: struct<value: int, currency: string>, quantity: int, ingredients: array<struct<name: string>>>"
    rows = [(k, None, (f"o{k}", [((1, "EUR"), 1, [(n,) for n in some])])) for k, some in enumerate(names)]
    orders = spark.createDataFrame([*rows, (9, "paid", rows[1][2])],
                                   f"log_offset long, payment string, details struct<id: string, dishes: array<{dish}>>")
    got = {(r.log_offset, r.order_id): (r.note.split()[-1], r.ingredients) for r in sales.missed_notes(orders).collect()}
    assert got == {(0, "o0"): ("nuts.", ["almond", "hazelnuts"]), (1, "o1"): ("eggs.", ["Egg"]), (2, "o2"): ("eggs.", ["egg "]),
                   (4, "o4"): ("spicy.", ["Chilly", "chili"])}
