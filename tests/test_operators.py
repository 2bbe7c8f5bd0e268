"""Operators with tiny blocks, so results must be carried across many blocks,
compared with brute-force Python models on generated rows (nulls and ties included)."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyline.operators.joins import ASOF, asof_join, asof_lookup
from keyline.operators.ordered import Running, balanced_blocks, balanced_offsets, offset_block, running, time_block
from keyline.operators.sessions import sessionize
from keyline.operators.tables import latest_per_key

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2026, 3, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(rows=rows_strategy, block=st.integers(1, 5))
def test_running_matches_model(spark, rows, block):
    data = [(k, off, v) for off, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, off long, v int")
    out = running(
        df,
        [
            Running("sum_", "v", "sum"),
            Running("max_", "v", "max", include_self=False),
            Running("last_", "v", "last", include_self=False),
            Running("n", F.lit(1), "count"),
        ],
        ["k"],
        ["off"],
        offset_block("off", block),
    )
    got = {r.off: (r.sum_, r.max_, r.last_, r.n) for r in out.collect()}
    for k in {r[0] for r in data}:
        seen = []
        for key, off, v in data:
            if key != k:
                continue
            prev = [x for x in seen if x is not None]
            s = sum(x for x in seen + [v] if x is not None)
            want = (s, max(prev) if prev else None, prev[-1] if prev else None, len(seen) + 1)
            assert got[off] == want
            seen.append(v)


@SETTINGS
@given(rows=rows_strategy, block=st.integers(1, 5))
def test_reverse_next_value(spark, rows, block):
    data = [(k, off, v) for off, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, off long, v int")
    out = running(df, [Running("nxt", "v", "last", include_self=False)], ["k"], ["off"], offset_block("off", block), reverse=True)
    got = {r.off: r.nxt for r in out.collect()}
    for i, (k, off, _) in enumerate(data):
        later = [v for kk, o, v in data[i + 1:] if kk == k and v is not None]
        assert got[off] == (later[0] if later else None)


@SETTINGS
@given(
    events=st.lists(
        st.tuples(st.sampled_from(["p", "q"]), st.integers(0, 30), st.sampled_from(["rate", "put", "del"])),
        min_size=1,
        max_size=40,
    ),
    block=st.integers(1, 4),
)
def test_asof_matches_model(spark, events, block):
    ms = dt.timedelta(minutes=1)
    stream = [(f"r{i}", k, T0 + t * ms, i) for i, (k, t, kind) in enumerate(events) if kind == "rate"]
    table = [
        (k, T0 + t * ms, i, None if kind == "del" else f"v{i}", kind == "del")
        for i, (k, t, kind) in enumerate(events)
        if kind != "rate"
    ]
    s = spark.createDataFrame(stream, "id string, key string, ts timestamp, off long")
    tb = spark.createDataFrame(table, "pkey string, ts timestamp, off long, name string, deleted boolean")
    got = {
        r.id: r.name
        for r in asof_join(
            s, tb, stream_key="key", stream_ts="ts", stream_order="off", table_key="pkey", table_ts="ts",
            table_order="off", payload=["name"], deleted="deleted", block_ms=block * 60_000,
        ).collect()
    }
    want = {}
    for sid, key, ts, _ in stream:
        cands = [(t, o, n, d) for k, t, o, n, d in table if k == key and t <= ts]
        if cands:
            t, o, n, d = max(cands, key=lambda c: (c[0], c[1]))
            if not d:
                want[sid] = n
    assert got == want


@SETTINGS
@given(times=st.lists(st.tuples(st.sampled_from(["F1", "F2"]), st.integers(0, 200)), min_size=1, max_size=40),
       block=st.integers(1, 30))
def test_sessions_match_model(spark, times, block):
    gap = 15 * 60_000
    data = [(f, T0 + dt.timedelta(minutes=m), i) for i, (f, m) in enumerate(times)]
    df = spark.createDataFrame(data, "fryer string, ts timestamp, off long")
    got = sorted(
        (r.fryer, r.session_start, r.session_end, r.readings)
        for r in sessionize(df, key="fryer", ts="ts", tiebreak="off", gap_ms=gap, block_ms=block * 60_000).collect()
    )
    want = []
    for f in sorted({d[0] for d in data}):
        ts = sorted(d[1] for d in data if d[0] == f)
        cur = [ts[0], ts[0], 1]
        for t in ts[1:]:
            if (t - cur[1]).total_seconds() * 1000 > gap:
                want.append((f, cur[0], cur[1], cur[2]))
                cur = [t, t, 1]
            else:
                cur[1], cur[2] = t, cur[2] + 1
        want.append((f, cur[0], cur[1], cur[2]))
    assert got == sorted(want)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 100)), min_size=1, max_size=30, unique_by=lambda r: r[1]))
def test_latest_per_key(spark, rows):
    df = spark.createDataFrame([(k, off, f"v{off}") for k, off in rows], "k string, off long, v string")
    got = {r.k: (r.off, r.v) for r in latest_per_key(df, ["k"], ["off"]).collect()}
    want = {}
    for k, off in rows:
        if k not in want or off > want[k][0]:
            want[k] = (off, f"v{off}")
    assert got == want


def test_global_stream_time_with_peers_and_small_blocks(spark):
    # Global running maximum (no key) with ties taken together, over many blocks.
    data = [(i // 2, i % 3 * 10 + i) for i in range(30)]
    df = spark.createDataFrame(data, "pos long, v long").withColumn("ts", F.timestamp_millis(F.col("pos") * 1000))
    out = running(df, [Running("st", "v", "max")], [], ["ts"], time_block("ts", 3000), peers=True)
    got = sorted((r.pos, r.v, r.st) for r in out.collect())
    for pos, v, stime in got:
        assert stime == max(vv for pp, vv in data if pp <= pos)


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(-10**6, 10**6), st.integers(1, 10**4)), min_size=1, max_size=30))
def test_round_up_mean_matches_fractions(spark, pairs):
    from fractions import Fraction
    import math

    from keyline.functions.numbers import mean_round_up

    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(mean_round_up(F.col("s"), F.col("n"))).collect()]
    for (s, n), g in zip(pairs, got):
        q = math.ceil(Fraction(abs(s) * 100, n))
        assert g == (-q if s < 0 else q) / 100


@SETTINGS
@given(picks=st.lists(st.tuples(st.sampled_from(["u1", "u2", "U1", "u3"]), st.sampled_from(["a", "b", "c"])),
                      min_size=1, max_size=30))
def test_meal_changes_match_model(spark, picks):
    from keyline.plans import meals

    lines = [(i, f"{u},goto-meal:{m}") for i, (u, m) in enumerate(picks)]
    df = spark.createDataFrame(lines, "log_offset long, line string")
    got = sorted((r.log_offset, r.step, r.meal, r["count"]) for r in meals.meal_changes(df, block_offsets=3).collect())
    current, counts, want = {}, {}, []
    for off, (u, m) in enumerate(picks):
        u = u.lower()
        if u in current:
            old = current[u]
            counts[old] -= 1
            want.append((off, 0, old, counts[old]))
        current[u] = m
        counts[m] = counts.get(m, 0) + 1
        want.append((off, 1, m, counts[m]))
    assert got == sorted(want)
    final = {r.meal: r["count"] for r in meals.meal_counts(df).collect()}
    assert final == {m: str(c) for m, c in counts.items()}


def test_blocks_are_alike_in_a_burst_with_a_stray_time(spark):
    # Times made up for the test: most within a minute, some over a month, and one fifty years earlier.
    times = spark.range(40_000).selectExpr(
        "id", "timestamp_millis(CASE WHEN id = 0 THEN 200000000000 WHEN id % 10 = 0 THEN 1772323200000 + id * 60000 "
              "ELSE 1772400000000 + id END) AS ts")
    limits = balanced_blocks(times, "ts", rows_per_block=1000)
    sizes = [r["count"] for r in times.groupBy(time_block("ts", limits)).count().collect()]
    assert sum(sizes) == 40_000 and 35 <= len(sizes) <= 45 and max(sizes) < 1500
    ordered = times.select("ts", time_block("ts", limits).alias("block")).orderBy("ts", "block").collect()
    assert [r.block for r in ordered] == sorted(r.block for r in ordered)
    assert isinstance(balanced_blocks(times, "ts"), int) and isinstance(balanced_blocks(times.limit(0), "ts"), int)


def test_offset_blocks_hold_alike_many_rows_in_a_log_with_gaps(spark):
    log = spark.range(10_000).selectExpr("id * 5000 AS log_offset")
    limits = balanced_offsets(log, rows_per_block=1000)
    sizes = [r["count"] for r in log.groupBy(offset_block("log_offset", limits)).count().collect()]
    assert sum(sizes) == 10_000 and 9 <= len(sizes) <= 11 and max(sizes) < 1500


def test_versions_of_a_large_log_are_looked_up_in_more_tasks(spark):
    rows = spark.range(2000).selectExpr("concat('k', id % 7) AS k", "timestamp_millis(id * 1000) AS ts", "id AS off")
    table = rows.where("off % 50 < 7").withColumn("name", F.col("off").cast("string"))

    def found(blocks):
        return asof_join(rows, table, stream_key="k", stream_ts="ts", stream_order="off", table_key="k", table_ts="ts",
                         table_order="off", payload=["name"], block_ms=blocks)

    # Limits stand for about two million rows each.
    many = found([k * 100_000 for k in range(1, 20)])
    assert many.rdd.getNumPartitions() >= 80
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, found(86_400_000).collect()))


def test_sessions_over_uneven_blocks(spark):
    rows = [(k, "a" if k % 3 else "b", k * k * 1000) for k in range(300)]
    df = spark.createDataFrame(rows, "off long, k string, ms long").withColumn("ts", F.timestamp_millis("ms"))

    def found(blocks):
        out = sessionize(df, key="k", ts="ts", tiebreak="off", gap_ms=900_000, block_ms=blocks)
        return sorted(map(tuple, out.collect()))

    limits = balanced_blocks(df, "ts", rows_per_block=20)
    assert len(limits) == 14 and found(limits) == found(86_400_000 * 365)


def test_asof_lookup_moves_the_order_once_and_keeps_its_type(spark):
    def lookup(columns):
        stream = spark.createDataFrame([("a", 5, 1, 7), ("a", 1, None, 8), ("b", 5, 3, 9), (None, 5, 4, 9)],
                                       "k string, s long, off int, v int").withColumn("ts", F.timestamp_seconds("s"))
        table = spark.createDataFrame([("a", 2, 1, "x"), ("a", 5, 2, "y"), ("b", 6, 3, "z")],
                                      "k string, s long, off long, name string").withColumn("ts", F.timestamp_seconds("s"))
        return asof_lookup(stream.select(*columns), table, stream_key="k", stream_ts="ts", stream_order="off", table_key="k",
                           table_ts="ts", table_order="off", payload=["name"], block_ms=2000)

    found = lookup(["k", "ts", "off", "v"])
    assert found.schema["off"].dataType.simpleString() == "int"
    want = {("a", 1, 7, "y"), ("a", None, 8, None), ("b", 3, 9, None)}
    assert {(r.k, r.off, r.v, r[ASOF] and r[ASOF]["name"]) for r in found.collect()} == want
    # Nothing but the key, the time and the order.
    assert {(r.k, r.off, r[ASOF] and r[ASOF]["name"]) for r in lookup(["k", "ts", "off"]).collect()} == {
        (k, off, name) for k, off, _, name in want}
    rows = re.findall(r"struct\(([^)]*)\) AS _row", found._jdf.queryExecution().analyzed().toString())
    assert rows and not any("off" in row for row in rows)
