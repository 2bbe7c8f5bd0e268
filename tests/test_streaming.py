"""Streaming jobs read logs split into segments, stop and restart, and must equal the batch jobs."""

import datetime as dt
import os
import tempfile
from functools import partial

import pytest
from pyspark.sql import functions as F

from keyline.plans import products, sales, trips, trucks, words
from keyline.sources.sinks import batch_folder
from keyline.streaming import counts, events, outputs
from keyline.streaming import tables as table_streams
from tests.helpers import assert_same_rows


def _segmented(spark, tables_dir, name, parts=3):
    """Copy a log into ``parts`` segments by offset range, as a log that grew over time."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    bounds = df.agg(F.min("log_offset"), F.max("log_offset")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    for i in range(parts):
        seg = df.where((F.col("log_offset") >= lo + i * step) & (F.col("log_offset") < lo + (i + 1) * step))
        tmp = f"{out}/_seg{i}"
        seg.coalesce(1).write.parquet(tmp)
        part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
        os.rename(f"{tmp}/{part}", f"{out}/{name}-{i:04d}.parquet")
    return out


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_trip_stream_within_bounds(spark, tables):
    seg_dir = _segmented(spark, tables, "departures")
    arr_dir = _segmented(spark, tables, "arrivals")
    for f in os.listdir(arr_dir):
        if f.endswith(".parquet"):
            os.rename(f"{arr_dir}/{f}", f"{seg_dir}/{f}")
    got = {(r.store_id, r.window_start): r.trip_count for r in events.daily_short_trips_stream(spark, seg_dir).collect()}
    lower = {(r.store_id, r.window_start): r.trip_count for r in trips.daily_short_trips(spark, tables).collect()}
    upper = {
        (r.store_id, r.window_start): r.trip_count
        for r in trips.hopping_counts(trips.trip_pairs_of(spark, tables), size="1 day", step="1 day").collect()
    }
    assert set(got) <= set(upper)
    for k in set(got) | set(lower):
        assert lower.get(k, 0) <= got.get(k, 0) <= upper.get(k, 0)


def test_trip_stream_pairs_across_runs_without_state_for_every_record(spark):
    base, logs = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = ("log_partition int, log_offset long, record_ts timestamp, trip_id string, vehicle_id string, store_id string, "
              "event_ts timestamp, vehicle_type string")

    def append(name, segment, *rows):
        data = [(0, offset, dt.datetime(2026, 3, 20), trip, "v", store, time, "van") for offset, trip, store, time in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{logs}/{name}-{segment}.parquet")

    def counts_now():
        rows = events.daily_short_trips_stream(spark, logs, base=base).collect()
        return {(r.store_id, r.window_start.day): r.trip_count for r in rows}

    at = partial(dt.datetime, 2026, 3)
    append("departures", 0, (5, "a", None, at(10, 12)), (6, "b", None, at(10, 12)), (6, "b", None, at(10, 12)),
           (7, None, None, at(10, 12)), (8, "c", None, None), (9, "d", None, at(1, 12)))
    append("arrivals", 0, (5, "b", "s", at(10, 12, 15)), (6, None, "s", at(10, 12)), (7, "c", "s", at(10, 12)))
    assert counts_now() == {("s", 10): 1}
    # The arrival of trip a comes a run later, trip b's records come again, the arrival of trip d is behind the watermark, and
    # trip e comes with offsets below those of the first run.
    append("departures", 1, (6, "b", None, at(10, 12)), (1, "e", None, at(10, 13)))
    append("arrivals", 1, (8, "a", None, at(10, 11, 45)), (5, "b", "s", at(10, 12, 15)), (9, "d", "s", at(1, 12)),
           (1, "e", "s", at(10, 13)))
    assert counts_now() == {("s", 10): 2, (None, 10): 1}
    assert counts_now() == {("s", 10): 2, (None, 10): 1}
    assert not os.path.exists(f"{base}/stage_checkpoint/state")


def test_warning_stream_warns_for_open_sessions(spark, tables):
    from keyline.plans import fryers
    from keyline.streaming import keyed

    # In one micro-batch a fryer knows only its own newest reading (the watermark
    # follows a batch later), so it may still warn on a session that another
    # fryer's later readings have closed; every session open at the end warns.
    warned = keyed.oil_quality_warnings_stream(spark, tables).collect()
    def in_range(df):
        return fryers.in_key_range(df, *fryers.FRYER_RANGE)

    open_sessions = {(r.fryer, r.session_start) for r in in_range(fryers.open_fryer_sessions(spark, tables)).collect()}
    all_sessions = {(r.fryer, r.session_start) for r in in_range(fryers.fryer_sessions(spark, tables)).collect()}
    got = {(w.fryer, w.session) for w in warned}
    assert open_sessions <= got <= all_sessions
    assert all(w.message == fryers.WARNING_MESSAGE for w in warned)


def test_closed_session_stream_equals_batch(spark, tables):
    from keyline.plans import fryers

    got = _rows(events.closed_fryer_sessions_stream(spark, tables))
    assert got == _rows(fryers.closed_fryer_sessions(spark, tables))


def test_warning_timers_fire_every_tick(spark, tables):
    from keyline.streaming import keyed

    warned = keyed.oil_quality_warnings_stream(spark, tables).collect()
    # Data arrives in the first batch; later warnings come from the five-second timers alone.
    per_session = {}
    for w in warned:
        per_session.setdefault((w.fryer, w.session), []).append(w.tick_ts)
    spans = [(max(v) - min(v)).total_seconds() for v in per_session.values()]
    assert spans and max(spans) >= 4


def test_product_table_snapshot_then_more_changes(spark, tables):
    seg = _segmented(spark, tables, "products", parts=3)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    snapshots = f"{base}/snapshots"
    first = _rows(table_streams.product_table_upsert(spark, seg, base=base, runs=1))
    upto = table_streams.compact_product_table(spark, f"{base}/target", snapshots)
    assert upto is not None
    assert _rows(table_streams.read_product_table(spark, f"{base}/target", snapshots)) == first
    # Changes written after the snapshot are applied on top of it.
    batch = spark.read.parquet(f"{seg}/products-0002.parquet")
    from keyline.plans import products as catalogue

    extra = table_streams.product_changes(catalogue.conform(batch).where("log_offset >= 0"))
    extra.write.mode("overwrite").parquet(batch_folder(f"{base}/target", upto + 1))
    got = _rows(table_streams.read_product_table(spark, f"{base}/target", snapshots))
    assert got == _rows(table_streams.read_product_table(spark, f"{base}/target"))
    assert got == _rows(products.product_table(spark, tables))


def _late_lines(spark, out):
    """A log in four folders of part files; two records are eight days late and one is delivered twice."""
    schema = "log_partition int, log_offset long, record_ts timestamp_ntz, line_key string, line string"
    days = {1: 10, 2: 18, 3: 10, 4: 9}
    for offset, day in days.items():
        rows = [(0, offset, f"2026-03-{day:02d} 00:00:00", None, "apples pears")]
        if offset == 4:
            rows.append((0, 2, "2026-03-18 00:00:00", None, "apples pears"))
        spark.createDataFrame(rows, schema.replace("timestamp_ntz", "string")) \
            .withColumn("record_ts", F.to_timestamp("record_ts")).repartition(2) \
            .write.parquet(f"{out}/text_lines-{offset}.parquet")


def test_late_records_in_folder_segments_are_counted_once(spark):
    out, base = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _late_lines(spark, out)
    got = {row["word"]: row["count"] for row in counts.word_count_stream(
        spark, out, base=base, files_per_batch=2).collect()}
    assert got == {"apples": "4", "pears": "4"}
    assert _rows(words.word_count(spark, out)) == _rows(counts.word_count_stream(spark, out, base=base))


def test_late_readings_count_while_their_session_is_open(spark):
    # Readings made up for the test: (offset, fryer, minute), one list for each segment.
    segments = [
        [(1, "F901", 0), (2, "F901", 10)],
        [(3, "F901", 5)],  # late, but its session is open
        [(4, "F902", 60)],
        [(1, "F901", 0), (5, "F901", 8)],  # a redelivery, and a reading of a closed session
        [(6, "F902", 200)],
    ]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    headers = ", ".join(f"named_struct('key', '{name}', 'value', CAST('{value}' AS BINARY))" for name, value in
                        [("oil_type", "VEGETABLE"), ("os_version", "1"), ("precision", "1")])
    for i, rows in enumerate(segments):
        spark.createDataFrame(rows, "log_offset long, fryer string, minute int").selectExpr(
            "log_offset", "fryer", "timestamp_millis(1772323200000 + minute * 60000) AS record_ts", "'S1' AS store",
            "170.0D AS temperature", "record_ts AS reading_ts", f"array({headers}) AS headers",
        ).coalesce(1).write.parquet(f"{out}/fryer_readings-{i}.parquet")
    got = events.closed_fryer_sessions_stream(spark, out, files_per_batch=1).selectExpr(
        "fryer", "(unix_millis(session_start) - 1772323200000) / 60000 AS a",
        "(unix_millis(session_end) - 1772323200000) / 60000 AS b", "readings")
    assert sorted(map(tuple, got.collect())) == [("F901", 0, 10, 3), ("F902", 60, 60, 1)]


def test_routing_from_latest_skips_only_the_backlog(spark, tables):
    orders = spark.read.parquet(f"{tables}/truck_orders.parquet")
    low, high = orders.selectExpr("percentile(log_offset, 0.4)", "percentile(log_offset, 0.7)").first()
    out, base = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    routed = {r.log_offset for r in trucks.order_routing(spark, tables).collect()}

    def run():
        rows = outputs.order_routing_from_latest(spark, out, started_at=None, base=base, runs=1).collect()
        assert len(rows) == len({r.log_offset for r in rows})
        return {r.log_offset for r in rows}

    orders.where(F.col("log_offset") <= low).write.parquet(f"{out}/truck_orders.parquet")
    assert run() == set()
    # While the job is stopped, orders arrive, and some of the backlog is delivered again.
    orders.where(F.col("log_offset").between(low - 50, high) & ((F.col("log_offset") > low) | (F.col("log_offset") % 2 == 0))) \
        .coalesce(1).write.parquet(f"{out}/truck_orders-1.parquet")
    assert run() == {offset for offset in routed if low < offset <= high}
    orders.where(F.col("log_offset") > high).coalesce(1).write.parquet(f"{out}/truck_orders-2.parquet")
    assert run() == {offset for offset in routed if offset > low}
    assert run() == {offset for offset in routed if offset > low}


def test_routing_from_a_start_in_the_past(spark, tables):
    assert_same_rows(outputs.order_routing_from_latest(spark, tables), tables, trucks.ORDER_ROUTING_FROM_LATEST_SQL)
    everything = outputs.order_routing_from_latest(spark, tables, started_at="2020-01-01 00:00:00")
    assert everything.count() == trucks.order_routing(spark, tables).count()


def _delivered_again(spark, rows, schema, out, name):
    """A log in three segments; the second and third also bring the first record again.  Made up for the test."""
    for i, part in enumerate((rows[:2], rows[:1] + rows[2:4] + rows[2:3], rows[:1] + rows[4:])):
        spark.createDataFrame(part, schema).selectExpr(
            "*", "timestamp_millis(1772323200000 + log_offset) AS record_ts").coalesce(1).write.parquet(f"{out}/{name}-{i}.parquet")


def test_changelog_keeps_no_state_for_single_ratings(spark):
    out, base = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    rows = [(0, "P1", 2), (128, "P2", 5), (256, "P1", 4), (384, "P1", 5), (512, "P2", 1), (640, "P3", 3)]
    _delivered_again(spark, rows, "log_offset long, product_id string, score int", out, "ratings")
    got = table_streams.write_rating_changelog(spark, out, base=base, files_per_batch=1)
    assert sorted(map(tuple, got.collect())) == [("P1", 3.67, 3), ("P2", 3.0, 2), ("P3", 3.0, 1)]
    assert not os.path.exists(f"{base}/checkpoint/state")


def test_score_details_stream_keeps_no_state_for_single_records(spark):
    from keyline.streaming import keyed

    out, base = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    rows = [(10, "P1", 2), (128, "P1", 5), (256, "P1", 4), (384, "P1", 5), (512, "P1", 1)]
    _delivered_again(spark, rows, "log_offset long, product_id string, score int", out, "ratings")
    updates = [(k, "P1", "P1", f"Soup {k}") for k in (0, 5, 200, 300, 500)]
    _delivered_again(spark, updates, "log_offset long, product_key string, product_id string, name string", out, "products")
    got = keyed.rating_score_details_stream(spark, out, base=base, files_per_batch=1)
    assert sorted(map(tuple, got.collect())) == [
        (10, "P1", 2.0, "Soup 5"), (128, "P1", 3.5, "Soup 5"), (256, "P1", 3.67, "Soup 200"), (384, "P1", 4.0, "Soup 300"),
        (512, "P1", 3.4, "Soup 500")]
    assert not os.path.exists(f"{base}/checkpoint/state")
