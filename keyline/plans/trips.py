"""Delivery trips: departures paired with arrivals, and daily counts with a grace rule.

A departure and an arrival of the same trip pair when their payload times
are at most 15 minutes apart, either way.  Daily counts drop a pair when the
stream has moved past its day's end plus one hour of grace; "stream time" is
the greatest trip time over the pairs formed so far, in the order the pairs
form (the arrival position of their later record).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.numbers import floor_div, mean_round_up
from keyline.functions.times import utc_date, utc_day_start, utc_timestamp
from keyline.operators.joins import interval_join, nearest_times
from keyline.operators.ordered import Blocks, Running, balanced_blocks, millis_block, offset_block, running, time_block
from keyline.operators.tables import latest_per_key
from keyline.session import materialize, run_folder
from keyline.sources.logs import read_log, read_table

PAIR_WINDOW_MS = 15 * 60 * 1000
GRACE = "1 hour"
DAY_MS = 86_400_000


def pairs(departures: DataFrame, arrivals: DataFrame, *, within_ms: int = PAIR_WINDOW_MS) -> DataFrame:
    """Every departure/arrival pair of a trip within ``within_ms`` of each other.

    Records with a null payload time are ignored.  ``position`` orders pairs by
    when they form: the later of the two records by (record_ts, departures
    first, log_offset).
    """
    d = departures.where(F.col("event_ts").isNotNull()).select(
        F.col("trip_id").alias("_d_trip"),
        F.col("log_offset").alias("dep_offset"),
        F.col("vehicle_id").alias("_d_vehicle"),
        F.col("vehicle_type").alias("vehicle_type"),
        F.col("event_ts").alias("_d_ts"),
        F.col("record_ts").alias("_d_rec"),
    )
    a = arrivals.where(F.col("event_ts").isNotNull()).select(
        F.col("trip_id").alias("_a_trip"),
        F.col("log_offset").alias("arr_offset"),
        F.col("store_id").alias("_a_store"),
        F.col("event_ts").alias("_a_ts"),
        F.col("record_ts").alias("_a_rec"),
    )
    j = interval_join(d, a, left_key="_d_trip", right_key="_a_trip", left_ts="_d_ts", right_ts="_a_ts", within_ms=within_ms)
    d_ms, a_ms = F.unix_millis("_d_ts"), F.unix_millis("_a_ts")
    position = F.greatest(
        F.struct(F.col("_d_rec").alias("ts"), F.lit(0).alias("src"), F.col("dep_offset").alias("off")),
        F.struct(F.col("_a_rec").alias("ts"), F.lit(1).alias("src"), F.col("arr_offset").alias("off")),
    )
    return j.select(
        "dep_offset",
        "arr_offset",
        F.col("_d_trip").alias("trip_id"),
        F.col("_d_vehicle").alias("vehicle_id"),
        F.col("_a_store").alias("store_id"),
        utc_date("_d_ts").alias("trip_date"),
        F.pmod(d_ms, F.lit(DAY_MS)).cast("int").alias("trip_start_time"),
        floor_div(a_ms - d_ms, F.lit(1000)).alias("duration"),
        F.greatest("_d_ts", "_a_ts").alias("trip_time"),
        "vehicle_type",
        position.alias("position"),
    )


def with_lateness(trip_pairs: DataFrame, *, block_ms: Blocks = 600_000) -> DataFrame:
    """Add the daily window, the stream time at each pair and whether it is late.

    Stream time is a running maximum over one global order.  It is computed
    per block of formation time with the maxima of earlier blocks carried in,
    so no task has to sort all pairs.  A pair is late when its window end
    plus the grace is at most the stream time.  Rows and block maxima both read
    the pairs, so these are checkpointed once.
    """
    p = materialize(trip_pairs).select(
        "*",
        F.col("position.ts").alias("_pts"),
        F.col("position.src").alias("_psrc"),
        F.col("position.off").alias("_poff"),
    )
    timed = running(
        p,
        [Running("stream_time", "trip_time", "max")],
        [],
        ["_pts", "_psrc", "_poff"],
        time_block("_pts", block_ms),
        peers=True,
    )
    start = utc_day_start("trip_time")
    end = F.timestamp_millis(F.unix_millis(start) + F.lit(DAY_MS))
    return timed.drop("_pts", "_psrc", "_poff").select(
        "*",
        start.alias("window_start"),
        end.alias("window_end"),
        (end + F.expr(f"INTERVAL {GRACE}") <= F.col("stream_time")).alias("is_late"),
    )


def daily_counts(trip_pairs: DataFrame, *, block_ms: Blocks = 600_000) -> DataFrame:
    """Short trips per arrival store and UTC day, without the pairs past the grace."""
    kept = with_lateness(trip_pairs, block_ms=block_ms).where(~F.col("is_late"))
    return kept.groupBy("store_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("trip_count"))


def daily_changes(trip_pairs: DataFrame, *, block_ms: Blocks = 600_000) -> DataFrame:
    """Every update of the daily counts: one row per counted pair, with its store's count for the day so far.

    Pairs count in the order in which they form; those that one record forms follow each other by their offsets.  The
    running count of a store and day is cut into blocks of time, as one store may have most trips.
    """
    kept = with_lateness(trip_pairs, block_ms=block_ms).where(~F.col("is_late"))
    # Null stores are one store; a running aggregate needs keys that aren't null.
    store = F.coalesce(F.concat(F.lit("="), F.col("store_id")), F.lit(""))
    ordered = kept.select(
        "dep_offset", "arr_offset", "store_id", "window_start", "window_end", store.alias("_store"),
        F.col("position.ts").alias("_ts"), F.col("position.src").alias("_src"), F.col("position.off").alias("_off"))
    counted = running(
        materialize(ordered),
        [Running("trip_count", F.lit(1), "count")],
        ["_store", "window_start"],
        ["_ts", "_src", "_off", "dep_offset", "arr_offset"],
        time_block("_ts", block_ms),
    )
    return counted.select("dep_offset", "arr_offset", "store_id", "window_start", "window_end", "trip_count")


def write_daily_changelog(changes: DataFrame, path: str) -> None:
    """Write count updates keyed by store and window: sorted by key, a busy store's over several files."""
    order = ["store_id", "window_start", "trip_count"]
    changes.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def read_daily_changelog(spark: SparkSession, path: str) -> DataFrame:
    """The compacted changelog: the latest count of each store and window."""
    changes = spark.read.parquet(path).select("store_id", "window_start", "window_end", "trip_count")
    return latest_per_key(changes, ["store_id", "window_start", "window_end"], ["trip_count"])


def outcomes(departures: DataFrame, arrivals: DataFrame, *, within_ms: int = PAIR_WINDOW_MS,
             block_ms: Blocks = 3_600_000, keep: tuple[str, ...] = ()) -> DataFrame:
    """What became of every departure: outcome and time to the nearest arrival of its trip (negative: it came first).

    outcome is 'no_payload' for a departure without a payload time, 'no_arrival' if its trip has none, 'short' up to
    ``within_ms`` either way, as trips pair, and else 'long'.  Columns of ``departures`` in ``keep`` pass through.
    """
    own = departures.select(F.col("log_offset").alias("dep_offset"), "trip_id", "store_id", "event_ts", *keep)
    found = nearest_times(own, arrivals, left_key="trip_id", right_key="trip_id", left_ts="event_ts",
                          right_ts="event_ts", out="_arrival", block_ms=block_ms)
    gap = F.unix_micros("_arrival") - F.unix_micros("event_ts")
    outcome = (
        F.when(F.col("event_ts").isNull(), "no_payload")
        .when(F.col("_arrival").isNull(), "no_arrival")
        .when(F.abs(gap) <= within_ms * 1000, "short")
        .otherwise("long")
    )
    return found.select("dep_offset", "trip_id", "store_id", "event_ts", outcome.alias("outcome"),
                        floor_div(gap, F.lit(1000)).cast("long").alias("gap_ms"), *keep)


def road_time(departure_outcomes: DataFrame, *, block_ms: Blocks = 3_600_000) -> DataFrame:
    """Trips and milliseconds on the road per vehicle and UTC day, with overlapping trips counted once.

    ``departure_outcomes`` has vehicle_id, event_ts and gap_ms: a trip lasts from its departure to the nearest arrival.
    Departures without a later arrival, or without a vehicle, are no trips.  A trip is cut at midnight.  In the order of
    their starts, each part adds the time after the latest end so far; that running end is carried over blocks of time,
    as one vehicle id may have most trips.
    """
    start = F.unix_millis("event_ts")
    trips = departure_outcomes.where((F.col("gap_ms") > 0) & F.col("vehicle_id").isNotNull()).select(
        "vehicle_id", start.alias("_start"), (start + F.col("gap_ms")).alias("_end"))
    first, last = (floor_div(ms, F.lit(DAY_MS)) for ms in (F.col("_start"), F.col("_end") - 1))
    parts = trips.withColumn("_day", F.explode(F.sequence(first, last))).select(
        "vehicle_id", "_day",
        F.greatest("_start", F.col("_day") * DAY_MS).alias("_start"),
        F.least("_end", (F.col("_day") + 1) * DAY_MS).alias("_end"))
    covered = running(
        materialize(parts), [Running("_covered", "_end", "max", include_self=False)],
        ["vehicle_id", "_day"], ["_start", "_end"], millis_block(F.col("_start"), block_ms))
    new = F.greatest(F.lit(0), F.col("_end") - F.greatest("_start", "_covered"))
    return covered.groupBy("vehicle_id", F.date_from_unix_date(F.col("_day").cast("int")).alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(new).alias("road_ms"))


def windows_in_range(daily: DataFrame, start: str, end: str) -> DataFrame:
    """Daily counts whose window starts in ``[start, end]``, newest first."""
    return daily.where(
        F.col("window_start").between(utc_timestamp(start), utc_timestamp(end))
    ).orderBy(F.col("window_start").desc(), F.col("store_id"))


def hopping_counts(trip_pairs: DataFrame, *, size: str = "1 day", step: str = "6 hours") -> DataFrame:
    """Short trips per arrival store in epoch-aligned windows of ``size`` every ``step``."""
    agg = trip_pairs.groupBy("store_id", F.window("trip_time", size, step).alias("w")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    return agg.select("store_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trip_count")


def daily_duration(trip_pairs: DataFrame) -> DataFrame:
    """Trips, total and mean duration per arrival store and UTC day of trip time."""
    agg = trip_pairs.groupBy("store_id", utc_date("trip_time").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("duration").alias("total_seconds")
    )
    return agg.select(
        "store_id", "day", "trips", "total_seconds",
        mean_round_up(F.col("total_seconds"), F.col("trips")).alias("mean_seconds"),
    )


def vehicle_type_counts(trip_pairs: DataFrame) -> DataFrame:
    """Short trips per departure vehicle type and UTC day of trip time."""
    return trip_pairs.groupBy("vehicle_type", utc_date("trip_time").alias("day")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def duration_quantiles(trip_pairs: DataFrame, *, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of duration per arrival store.

    ``percentile_approx`` keeps a bounded sketch per group and reduces it
    map-side; its rank error is about ``1 / accuracy`` of the group size.
    """
    agg = trip_pairs.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("duration", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "store_id", "trips", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90")
    )


def event_times(departures: DataFrame, arrivals: DataFrame, *, block_offsets: int = 1 << 20) -> DataFrame:
    """Each record's event time: its payload time, or else the greatest payload
    time among earlier records of the same log partition (null if none)."""
    both = departures.select(F.lit("departure").alias("source"), "log_partition", "log_offset", "trip_id", "event_ts").unionByName(
        arrivals.select(F.lit("arrival").alias("source"), "log_partition", "log_offset", "trip_id", "event_ts")
    )
    run = running(
        both,
        [Running("_before", "event_ts", "max", include_self=False)],
        ["source", "log_partition"],
        ["log_offset"],
        offset_block("log_offset", block_offsets),
    )
    return run.select("source", "log_offset", "trip_id", F.coalesce("event_ts", "_before").alias("event_time"))


def trip_pairs_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    timed = F.col("event_ts").isNotNull()
    return pairs(read_log(spark, tables_dir, "departures", where=timed), read_log(spark, tables_dir, "arrivals", where=timed))


def formation_block_ms(spark: SparkSession, tables_dir: str) -> int:
    """Block length for the stream-time order, sized from the arrivals log."""
    return balanced_blocks(read_table(spark, tables_dir, "arrivals"), "record_ts")


# Jobs over a folder of log tables.


def short_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired departures and arrivals with vehicle, store, date, start time and duration."""
    return trip_pairs_of(spark, tables_dir).drop("vehicle_type", "position")


def daily_short_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short trips per arrival store and day, after the one-hour grace."""
    return daily_counts(trip_pairs_of(spark, tables_dir), block_ms=formation_block_ms(spark, tables_dir))


def daily_trip_outputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The daily counts, and every update that led to them."""
    changes = materialize(daily_changes(
        trip_pairs_of(spark, tables_dir), block_ms=formation_block_ms(spark, tables_dir)))
    counts = changes.groupBy("store_id", "window_start", "window_end").agg(F.max("trip_count").alias("trip_count"))
    return {"": counts, "changes": changes}


def daily_short_trip_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every update of the daily short-trip counts, written as a changelog by store and window and read back."""
    path = run_folder(spark, "daily_short_trip_changes")
    write_daily_changelog(
        daily_changes(trip_pairs_of(spark, tables_dir), block_ms=formation_block_ms(spark, tables_dir)), path)
    return spark.read.parquet(path)


def departure_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each departure's trip was short, long or never arrived."""
    return outcomes(
        read_log(spark, tables_dir, "departures"),
        read_table(spark, tables_dir, "arrivals"),
        block_ms=balanced_blocks(read_table(spark, tables_dir, "departures"), "event_ts"),
    )


def late_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair with its window, stream time and whether the daily count drops it."""
    return with_lateness(trip_pairs_of(spark, tables_dir), block_ms=formation_block_ms(spark, tables_dir)).select(
        "dep_offset", "arr_offset", "window_start", "stream_time", "is_late"
    )


def store_windows_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily store counts with windows starting 2026-03-10 to 2026-03-15, newest first."""
    return windows_in_range(daily_short_trips(spark, tables_dir), "2026-03-10 00:00:00", "2026-03-15 00:00:00")


def hopping_short_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short trips per store in one-day windows every six hours."""
    return hopping_counts(trip_pairs_of(spark, tables_dir))


def store_daily_trip_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration per store and day."""
    return daily_duration(trip_pairs_of(spark, tables_dir))


def vehicle_type_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short trips per vehicle type and day."""
    return vehicle_type_counts(trip_pairs_of(spark, tables_dir))


def trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration quantiles per store."""
    return duration_quantiles(trip_pairs_of(spark, tables_dir))


def trip_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time per trip record, filled from the partition's latest time when missing."""
    return event_times(read_log(spark, tables_dir, "departures"), read_log(spark, tables_dir, "arrivals"))


def vehicle_road_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time on the road per vehicle and day."""
    departures, arrivals = (read_log(spark, tables_dir, name, where=F.col("event_ts").isNotNull())
                            for name in ("departures", "arrivals"))
    blocks = balanced_blocks(read_table(spark, tables_dir, "departures"), "event_ts")
    return road_time(outcomes(departures, arrivals, block_ms=blocks, keep=("vehicle_id",)), block_ms=blocks)


# SQL (DuckDB) stating the results of the jobs above.

_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT * FROM departures), a AS (SELECT DISTINCT * FROM arrivals)
SELECT d.log_offset AS dep_offset, a.log_offset AS arr_offset, d.trip_id, d.vehicle_id, a.store_id,
  timezone('UTC', d.event_ts)::DATE AS trip_date,
  ((epoch_us(d.event_ts) // 1000) % 86400000)::INTEGER AS trip_start_time,
  floor(((epoch_us(a.event_ts) // 1000) - (epoch_us(d.event_ts) // 1000)) / 1000)::BIGINT AS duration,
  timezone('UTC', greatest(d.event_ts, a.event_ts)) AS trip_time,
  d.vehicle_type,
  greatest((d.record_ts, 0, d.log_offset), (a.record_ts, 1, a.log_offset)) AS pos
FROM d JOIN a ON d.trip_id = a.trip_id
  AND abs((epoch_us(a.event_ts) // 1000) - (epoch_us(d.event_ts) // 1000)) <= 900000
WHERE d.event_ts IS NOT NULL AND a.event_ts IS NOT NULL
"""

SHORT_TRIPS_SQL = f"""
SELECT dep_offset, arr_offset, trip_id, vehicle_id, store_id, trip_date, trip_start_time, duration, trip_time
FROM ({_PAIRS_SQL})
"""

_LATENESS_SQL = f"""
WITH p AS ({_PAIRS_SQL})
SELECT *, date_trunc('day', trip_time) AS window_start,
  max(trip_time) OVER (ORDER BY pos RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
FROM p
"""

LATE_TRIP_RECORDS_SQL = f"""
SELECT dep_offset, arr_offset, window_start, stream_time,
  window_start + INTERVAL 1 DAY + INTERVAL 1 HOUR <= stream_time AS is_late
FROM ({_LATENESS_SQL})
"""

DAILY_SHORT_TRIPS_SQL = f"""
SELECT store_id, window_start, window_start + INTERVAL 1 DAY AS window_end, count(*) AS trip_count
FROM ({_LATENESS_SQL})
WHERE NOT (window_start + INTERVAL 1 DAY + INTERVAL 1 HOUR <= stream_time)
GROUP BY ALL
"""

DAILY_SHORT_TRIP_CHANGES_SQL = f"""
SELECT dep_offset, arr_offset, store_id, window_start, window_start + INTERVAL 1 DAY AS window_end,
  count(*) OVER (PARTITION BY store_id, window_start ORDER BY pos, dep_offset, arr_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_count
FROM ({_LATENESS_SQL})
WHERE NOT (window_start + INTERVAL 1 DAY + INTERVAL 1 HOUR <= stream_time)
"""

DEPARTURE_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT * FROM departures),
a AS (SELECT DISTINCT trip_id, event_ts FROM arrivals WHERE event_ts IS NOT NULL),
g AS (SELECT d.log_offset, epoch_us(a.event_ts) - epoch_us(d.event_ts) AS gap FROM d JOIN a USING (trip_id)
      WHERE d.event_ts IS NOT NULL),
n AS (SELECT log_offset, arg_min(gap, (abs(gap), -gap)) AS gap FROM g GROUP BY log_offset)
SELECT d.log_offset AS dep_offset, trip_id, store_id, event_ts,
  CASE WHEN event_ts IS NULL THEN 'no_payload' WHEN gap IS NULL THEN 'no_arrival'
       WHEN abs(gap) <= 900000000 THEN 'short' ELSE 'long' END AS outcome,
  floor(gap / 1000)::BIGINT AS gap_ms
FROM d LEFT JOIN n USING (log_offset)
"""

VEHICLE_ROAD_TIME_SQL = f"""
WITH t AS (SELECT vehicle_id, epoch_us(o.event_ts) // 1000 AS s, epoch_us(o.event_ts) // 1000 + gap_ms AS e
           FROM ({DEPARTURE_OUTCOMES_SQL}) o
           JOIN (SELECT DISTINCT log_offset AS dep_offset, vehicle_id FROM departures) USING (dep_offset)
           WHERE gap_ms > 0 AND vehicle_id IS NOT NULL),
d AS (SELECT vehicle_id, s, e, unnest(range(s // 86400000, (e - 1) // 86400000 + 1)) AS n FROM t),
p AS (SELECT vehicle_id, n, greatest(s, n * 86400000) AS s, least(e, (n + 1) * 86400000) AS e FROM d),
-- Stretches under way: a part that starts after all earlier ones have ended begins a new one.
g AS (SELECT *, s > coalesce(max(e) OVER (PARTITION BY vehicle_id, n ORDER BY s, e
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS fresh FROM p),
k AS (SELECT *, sum(fresh::INTEGER) OVER (PARTITION BY vehicle_id, n ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS stretch FROM g),
m AS (SELECT vehicle_id, n, stretch, count(*) AS trips, max(e) - min(s) AS ms FROM k GROUP BY ALL)
SELECT vehicle_id, DATE '1970-01-01' + n::INTEGER AS day, sum(trips)::BIGINT AS trips, sum(ms)::BIGINT AS road_ms
FROM m GROUP BY ALL
"""

STORE_WINDOWS_IN_RANGE_SQL = f"""
SELECT * FROM ({DAILY_SHORT_TRIPS_SQL})
WHERE window_start BETWEEN TIMESTAMP '2026-03-10 00:00:00' AND TIMESTAMP '2026-03-15 00:00:00'
ORDER BY window_start DESC
"""

HOPPING_SHORT_TRIP_COUNTS_SQL = f"""
WITH p AS ({_PAIRS_SQL}),
w AS (SELECT store_id, unnest(generate_series(
        to_timestamp((floor(epoch(trip_time))::BIGINT // 21600) * 21600 - 64800)::TIMESTAMP,
        to_timestamp((floor(epoch(trip_time))::BIGINT // 21600) * 21600)::TIMESTAMP, INTERVAL 6 HOUR)) AS window_start FROM p)
SELECT store_id, window_start, window_start + INTERVAL 1 DAY AS window_end, count(*) AS trip_count
FROM w GROUP BY ALL
"""

STORE_DAILY_TRIP_DURATION_SQL = f"""
WITH a AS (SELECT store_id, trip_time::DATE AS day, count(*) AS trips, sum(duration)::BIGINT AS total_seconds
           FROM ({_PAIRS_SQL}) GROUP BY ALL)
SELECT store_id, day, trips, total_seconds,
  (CASE WHEN total_seconds < 0 THEN -1 ELSE 1 END) * (((abs(total_seconds) * 100 + trips - 1) // trips)::DOUBLE / 100) AS mean_seconds
FROM a
"""

VEHICLE_TYPE_TRIP_COUNTS_SQL = f"""
SELECT vehicle_type, trip_time::DATE AS day, count(*) AS trips FROM ({_PAIRS_SQL}) GROUP BY ALL
"""

TRIP_EVENT_TIMES_SQL = """
WITH b AS (SELECT 'departure' AS source, * FROM (SELECT DISTINCT * FROM departures)
           UNION ALL SELECT 'arrival' AS source, * FROM (SELECT DISTINCT * FROM arrivals))
SELECT source, log_offset, trip_id,
  coalesce(event_ts, max(event_ts) OVER (PARTITION BY source, log_partition ORDER BY log_offset
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS event_time
FROM b
"""
