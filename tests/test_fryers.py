import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from keyline.plans import fryers
from tests.helpers import assert_same_rows

CASES = [
    (fryers.fryer_sessions, fryers.FRYER_SESSIONS_SQL),
    (fryers.closed_fryer_sessions, fryers.CLOSED_FRYER_SESSIONS_SQL),
    (fryers.open_fryer_sessions, fryers.OPEN_FRYER_SESSIONS_SQL),
    (fryers.fryer_sessions_in_range, fryers.FRYER_SESSIONS_IN_RANGE_SQL),
    (fryers.fryer_daily_session_stats, fryers.FRYER_DAILY_SESSION_STATS_SQL),
    (fryers.fryer_temperature_alerts, fryers.FRYER_TEMPERATURE_ALERTS_SQL),
    (fryers.oil_quality_warnings, fryers.OIL_QUALITY_WARNINGS_SQL),
    (fryers.oil_tests_scored, fryers.OIL_TESTS_SCORED_SQL),
    (fryers.fit_oil_wear_model, fryers.FIT_OIL_WEAR_MODEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


def test_headers_match_python_decoding(spark, tables):
    raw = spark.read.parquet(f"{tables}/fryer_readings.parquet").dropDuplicates(["log_offset"])
    got = {r.log_offset: r for r in fryers.conform(raw).collect()}
    for r in raw.collect():
        for name in fryers.HEADER_NAMES:
            values = [h.value for h in r.headers if h.key == name]
            want = bytes(values[-1]).decode("utf-8", errors="replace") if values and values[-1] is not None else None
            assert getattr(got[r.log_offset], name) == want
        g = got[r.log_offset]
        if g.oil_type is None or g.os_version is None or g.precision is None:
            assert g.reason == "missing_header"
        elif g.oil_type not in fryers.OIL_TYPES:
            assert g.reason == "bad_oil_type"
        else:
            assert g.reason is None


def _readings(spark, rows):
    return spark.createDataFrame(rows, "log_offset long, fryer string, record_ts timestamp")


def test_session_gap_edges(spark):
    t0 = dt.datetime(2026, 3, 1)
    ms = dt.timedelta(milliseconds=1)
    rows = [(1, "F1", t0), (2, "F1", t0 + 900000 * ms), (3, "F1", t0 + 1800001 * ms)]
    got = sorted((r.session_start, r.session_end, r.readings) for r in fryers.sessions(_readings(spark, rows)).collect())
    assert got == [(t0, t0 + 900000 * ms, 2), (t0 + 1800001 * ms, t0 + 1800001 * ms, 1)]


def test_key_range_is_bytewise(spark):
    df = spark.createDataFrame([(f,) for f in ["F900", "F901", "F95", "F999", "F9990"]], "fryer string")
    assert sorted(r.fryer for r in fryers.in_key_range(df, "F901", "F999").collect()) == ["F901", "F95", "F999"]


def test_warning_examples(spark):
    # Readings and ticks made up for the test, shaped like the fryer job's own cases.
    t = dt.datetime(2026, 3, 1, 12, 0)
    m = dt.timedelta(minutes=1)
    rows = [(1, "F902", t - 25 * m), (2, "F922", t - 24 * m), (3, "F922", t - 22 * m), (4, "F922", t - 20 * m)]
    r = _readings(spark, rows)
    ticks = spark.createDataFrame([(1, t)], "tick_id long, tick_ts timestamp")
    got = {(w.fryer, w.session, w.tpm_prediction) for w in fryers.warnings(fryers.sessions(r), r, ticks).collect()}
    assert got == {("F902", t - 25 * m, "15.0"), ("F922", t - 24 * m, "14.8")}


def _replay_model(readings, gap=900000):
    sessions = {}
    dropped = []
    s_time = None
    for off, fryer, t in sorted(readings):
        s_time = t if s_time is None else max(s_time, t)
        cur = sessions.setdefault(fryer, [])
        touch = [x for x in cur if x[1] >= t - gap and x[0] <= t + gap]
        start = min([t] + [x[0] for x in touch])
        end = max([t] + [x[1] for x in touch])
        if end + gap < s_time:
            dropped.append((off, fryer, t, s_time))
            continue
        for x in touch:
            cur.remove(x)
        cur.append((start, end, sum(x[2] for x in touch) + 1))
    return sessions, dropped


def test_replay_matches_model(spark, tables):
    r = fryers.readings_of(spark, tables)
    rows = [(x.log_offset, x.fryer, x.ms) for x in r.select("log_offset", "fryer", F.unix_millis("record_ts").alias("ms")).collect()]
    sessions, dropped = _replay_model(rows)
    replayed = fryers.replay(r).cache()
    got_s = sorted(
        (x.fryer, x.start_ms, x.end_ms, x.readings) for x in replayed.where("kind = 'session'").collect()
    )
    want_s = sorted((f, a, b, n) for f, xs in sessions.items() for a, b, n in xs)
    assert got_s == want_s
    got_d = sorted((x.log_offset, x.fryer, x.t_ms, x.s_ms) for x in replayed.where("kind = 'dropped'").collect())
    assert got_d == sorted(dropped)
    assert sum(n for *_, n in want_s) + len(dropped) == len(rows)
    assert len(dropped) > 0


def test_only_sessions_with_late_readings_are_replayed(spark, tables):
    # Readings made up for the test: one fryer has nearly all of them, and few come late.
    source = random.Random(6)
    now, rows = 0, []
    for offset in range(3000):
        now += source.choice([1, 2, 3, 5, 40])
        minute = now - source.choice([20, 35, 60]) if source.random() < 0.01 else now
        rows.append((offset, "F1" if source.random() < 0.9 else "F2", max(minute, 0)))
    readings = spark.createDataFrame(rows, "log_offset long, fryer string, minute int").selectExpr(
        "log_offset", "fryer", "timestamp_seconds(minute * 60) AS record_ts")
    sessions, dropped = _replay_model([(offset, fryer, minute * 60_000) for offset, fryer, minute in rows])
    for block_offsets, block_ms in ((64, 1_800_000), (1 << 20, 86_400_000)):
        sizes = {"block_offsets": block_offsets, "block_ms": block_ms}
        replayed = fryers.replay(readings, **sizes).collect()
        got = {(r.fryer, r.start_ms, r.end_ms, r.readings) for r in replayed if r.kind == "session"}
        assert got == {(fryer, *session) for fryer, own in sessions.items() for session in own}
        assert sorted(r.log_offset for r in replayed if r.kind == "dropped") == [row[0] for row in dropped] != []
        sent = fryers.readings_to_replay(fryers.timed_readings(readings, **sizes))
        assert len(dropped) < sent.count() < len(rows) / 3
        assert sent.select("fryer", "plain_ms").distinct().count() > 5


def test_temperature_alert_limits(spark):
    start, hour = dt.datetime(2026, 3, 1), dt.timedelta(hours=1)
    # Five readings of 170 and five of 180: mean 175, deviation 5, so 195 is at the limit and 196 beyond it.
    earlier = [170, 180] * 5
    rows = [(f, k + 100 * n, start + k * hour, t) for n, f in enumerate("abcd") for k, t in enumerate(earlier)]
    rows += [("a", 50, start + 12 * hour, 196), ("a", 51, start + 12 * hour, 400), ("b", 150, start + 12 * hour, 195),
             ("c", 250, start + 24 * hour, 196), ("d", 350, start + 24 * hour + dt.timedelta(microseconds=1), 196)]
    readings = spark.createDataFrame([(o, f, "s", ts, t) for f, o, ts, t in rows],
                                     "log_offset long, fryer string, store string, record_ts timestamp, temperature int")
    got = {r.log_offset: (r.expected, r.spread, r.compared)
           for r in fryers.temperature_alerts(readings, block_ms=5 * 3_600_000).collect()}
    assert got == {50: (175.0, 5.0, 10), 51: (175.0, 5.0, 10), 250: (175.0, 5.0, 10)}
