import datetime as dt
import random
import tempfile

import pytest

from keyline.plans import trips
from tests.helpers import assert_same_rows

CASES = [
    (trips.short_trips, trips.SHORT_TRIPS_SQL),
    (trips.late_trip_records, trips.LATE_TRIP_RECORDS_SQL),
    (trips.daily_short_trips, trips.DAILY_SHORT_TRIPS_SQL),
    (trips.daily_short_trip_changes, trips.DAILY_SHORT_TRIP_CHANGES_SQL),
    (trips.departure_outcomes, trips.DEPARTURE_OUTCOMES_SQL),
    (trips.vehicle_road_time, trips.VEHICLE_ROAD_TIME_SQL),
    (trips.store_windows_in_range, trips.STORE_WINDOWS_IN_RANGE_SQL),
    (trips.hopping_short_trip_counts, trips.HOPPING_SHORT_TRIP_COUNTS_SQL),
    (trips.store_daily_trip_duration, trips.STORE_DAILY_TRIP_DURATION_SQL),
    (trips.vehicle_type_trip_counts, trips.VEHICLE_TYPE_TRIP_COUNTS_SQL),
    (trips.trip_event_times, trips.TRIP_EVENT_TIMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


def _logs(spark, deps, arrs):
    schema = "log_partition int, log_offset long, record_ts timestamp, trip_id string, vehicle_id string, store_id string, event_ts timestamp, vehicle_type string"
    return spark.createDataFrame(deps, schema), spark.createDataFrame(arrs, schema)


def test_pair_bounds_and_midnight(spark):
    t0 = dt.datetime(2026, 3, 1, 9, 0)
    m = dt.timedelta(minutes=1)
    deps = [
        (0, 1, t0, "A", "v", "s", t0, "HORSE"),
        (0, 2, t0, "B", "v", "s", t0, "HORSE"),
        (0, 3, t0, "C", "v", "s", t0, "HORSE"),
        (0, 4, t0, "D", "v", "s", dt.datetime(2026, 3, 1, 23, 55), "HORSE"),
    ]
    arrs = [
        (0, 11, t0, "A", "w", "S1", t0 + 15 * m, "HORSE"),
        (0, 12, t0, "B", "w", "S1", t0 + 15 * m + dt.timedelta(milliseconds=1), "HORSE"),
        (0, 13, t0, "C", "w", "S1", t0 - 5 * m, "HORSE"),
        (0, 14, t0, "D", "w", "S2", dt.datetime(2026, 3, 2, 0, 5), "HORSE"),
    ]
    d, a = _logs(spark, deps, arrs)
    got = {r.trip_id: r for r in trips.pairs(d, a).collect()}
    assert set(got) == {"A", "C", "D"}
    assert got["C"].duration == -300
    assert got["D"].trip_date == dt.date(2026, 3, 1)
    daily = {r.store_id: r for r in trips.daily_counts(trips.pairs(d, a)).collect()}
    assert daily["S2"].window_start == dt.datetime(2026, 3, 2)


def test_grace_edge(spark):
    day1 = dt.datetime(2026, 3, 1, 12, 0)
    day2a = dt.datetime(2026, 3, 2, 0, 59, 59, 999000)
    day2b = dt.datetime(2026, 3, 2, 1, 0)
    m = dt.timedelta(minutes=1)
    # Stream reaches day 2 00:59:59.999, then a day-1 pair arrives: still counted.
    # Then stream reaches 01:00 and another day-1 pair arrives: dropped.
    deps = [
        (0, 1, day2a, "X", "v", "s", day2a, "HORSE"),
        (0, 3, day2a + m, "Y", "v", "s", day1, "HORSE"),
        (0, 5, day2b + m, "Z", "v", "s", day2b, "HORSE"),
        (0, 7, day2b + 2 * m, "W", "v", "s", day1, "HORSE"),
    ]
    arrs = [
        (0, 2, day2a, "X", "w", "S", day2a, "HORSE"),
        (0, 4, day2a + m, "Y", "w", "S", day1, "HORSE"),
        (0, 6, day2b + m, "Z", "w", "S", day2b, "HORSE"),
        (0, 8, day2b + 2 * m, "W", "w", "S", day1, "HORSE"),
    ]
    d, a = _logs(spark, deps, arrs)
    late = {r.dep_offset: r.is_late for r in trips.with_lateness(trips.pairs(d, a)).collect()}
    assert late == {1: False, 3: False, 5: False, 7: True}


def test_quantiles_ranks(spark, tables):
    q = {r.store_id: r for r in trips.trip_duration_quantiles(spark, tables).collect()}
    durs = {}
    for r in trips.short_trips(spark, tables).select("store_id", "duration").collect():
        durs.setdefault(r.store_id, []).append(r.duration)
    assert set(q) == set(durs)
    import math

    for store, values in durs.items():
        values.sort()
        n = len(values)
        assert q[store].trips == n
        for qq, got in ((0.5, q[store].p50), (0.9, q[store].p90)):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_days_are_utc_whatever_the_session_zone(spark, tables):
    before = sorted(map(repr, trips.daily_short_trips(spark, tables).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        daily = trips.daily_short_trips(spark, tables)
        spark.conf.set("spark.sql.session.timeZone", old)
        after = sorted(map(repr, daily.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert after == before


def test_count_updates_lead_to_the_daily_counts(spark, tables):
    pairs = trips.trip_pairs_of(spark, tables)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Short blocks, so that counts are carried over many of them.
    trips.write_daily_changelog(trips.daily_changes(pairs, block_ms=60_000), f"{out}/changes")
    steps = {}
    for r in spark.read.parquet(f"{out}/changes").collect():
        steps.setdefault((r.store_id, r.window_start), []).append(r.trip_count)
    final = {(r.store_id, r.window_start): r.trip_count for r in trips.daily_short_trips(spark, tables).collect()}
    assert {key: sorted(counts) for key, counts in steps.items()} == {k: list(range(1, n + 1)) for k, n in final.items()}
    latest = trips.read_daily_changelog(spark, f"{out}/changes")
    assert {(r.store_id, r.window_start): r.trip_count for r in latest.collect()} == final


def test_short_departures_are_the_short_trips(spark, tables):
    short = {r.dep_offset for r in trips.departure_outcomes(spark, tables).where("outcome = 'short'").collect()}
    assert short == {r.dep_offset for r in trips.short_trips(spark, tables).collect()}


def test_nearest_arrival_equals_brute_force(spark):
    # Trips made up for the test: few ids and few different times give many ties and repeats.
    source = random.Random(8)
    t0 = dt.datetime(2026, 3, 1)

    def log(count):
        return [(0, k, t0, source.choice([None, "A", "B", "C"]), "v", "s",
                 source.choice([None, *(t0 + dt.timedelta(minutes=5 * m, microseconds=source.choice([0, 0, 1])) for m in range(12))]),
                 "HORSE") for k in range(count)]

    deps, arrs = log(150), [row for row in log(40) if row[3] != "C"]
    d, a = _logs(spark, deps, arrs)
    for block_ms in (60_000, 700_000, 86_400_000):
        got = {r.dep_offset: (r.outcome, r.gap_ms) for r in trips.outcomes(d, a, block_ms=block_ms).collect()}
        assert len(got) == len(deps)
        for _, offset, _, trip, _, _, at, _ in deps:
            gaps = [(row[6] - at) // dt.timedelta(microseconds=1) for row in arrs if at and row[3] == trip and trip and row[6]]
            gap = min(gaps, key=lambda x: (abs(x), -x), default=None)
            outcome = "no_payload" if at is None else "no_arrival" if gap is None else "short" if abs(gap) <= 900_000_000 else "long"
            assert got[offset] == (outcome, None if gap is None else gap // 1000)


def test_road_time_counts_overlaps_once(spark):
    late = dt.datetime(2026, 3, 1, 23, 50)
    minute = 60_000
    rows = [("v", late, 20 * minute), ("v", late + dt.timedelta(minutes=15), 15 * minute), ("v", late, None), ("v", late, -5),
            (None, late, minute), ("w", dt.datetime(2026, 3, 1, 23), 60 * minute)]
    found = spark.createDataFrame(rows, "vehicle_id string, event_ts timestamp, gap_ms long")
    got = {tuple(row) for row in trips.road_time(found, block_ms=7 * minute).collect()}
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    # A trip that ends at midnight has no time in the next day.
    assert got == {("v", first, 1, 600_000), ("v", second, 2, 1_200_000), ("w", first, 1, 60 * minute)}


def test_road_time_equals_marking_every_millisecond(spark):
    chance = random.Random(5)
    midnight = dt.datetime(2026, 3, 2)
    rows = [(chance.choice("ab"), chance.randrange(-300, 300), chance.randrange(1, 90)) for _ in range(40)]
    found = spark.createDataFrame([(v, midnight + dt.timedelta(milliseconds=s), gap) for v, s, gap in rows],
                                  "vehicle_id string, event_ts timestamp, gap_ms long")
    got = {(r.vehicle_id, r.day): (r.trips, r.road_ms) for r in trips.road_time(found, block_ms=50).collect()}
    for vehicle in "ab":
        spans = [range(s, s + gap) for v, s, gap in rows if v == vehicle]
        for day, inside in ((dt.date(2026, 3, 1), lambda ms: ms < 0), (dt.date(2026, 3, 2), lambda ms: ms >= 0)):
            parts = [{ms for ms in span if inside(ms)} for span in spans]
            assert got[vehicle, day] == (sum(map(bool, parts)), len(set().union(*parts)))
