"""Deep-fryer readings: conformed headers, sessions, live-session warnings and oil tests.

Only readings with valid headers and vegetable oil take part in sessions.
Sessions use record time and split after more than 15 idle minutes.  A
session is closed once the stream time (the greatest record time seen) is at
least 15 minutes past its last reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.headers import last_header
from keyline.functions.numbers import tenths_text, tpm_tenths, whole_minutes
from keyline.functions.times import utc_date
from keyline.operators.keyed import KeyedProcessor, process_keyed
from keyline.operators.ordered import Blocks, Running, balanced_blocks, millis_block, offset_block, running, time_block
from keyline.operators.sessions import sessionize, with_session_start
from keyline.session import materialize
from keyline.sources.logs import read_log, read_table

# Oil types a reading may declare.
OIL_TYPES = ["VEGETABLE", "DUCK_FAT", "GHEE", "CONVENTIONAL_MOTOR_OIL"]
HEADER_NAMES = ["oil_type", "os_version", "precision"]
SESSION_OIL = "VEGETABLE"
GAP_MS = 15 * 60 * 1000
WARNING_MESSAGE = "The oil quality is below the requirement."
FRYER_RANGE = ("F901", "F999")
SESSION_COLUMNS = ["fryer", "session_start", "session_end", "readings"]


def conform(readings: DataFrame) -> DataFrame:
    """Headers promoted to columns, with a reason for readings to quarantine."""
    cols = {name: last_header(F.col("headers"), name) for name in HEADER_NAMES}
    missing = cols["oil_type"].isNull() | cols["os_version"].isNull() | cols["precision"].isNull()
    reason = F.when(missing, "missing_header").when(~cols["oil_type"].isin(*OIL_TYPES), "bad_oil_type")
    return readings.select(
        "log_offset", "record_ts", "fryer", "store", "temperature", "reading_ts",
        *[c.alias(n) for n, c in cols.items()],
        reason.alias("reason"),
    )


def session_readings(conformed: DataFrame) -> DataFrame:
    """Valid vegetable-oil readings: the input of every session job."""
    return conformed.where(F.col("reason").isNull() & (F.col("oil_type") == SESSION_OIL)).select(
        "log_offset", "fryer", "record_ts"
    )


def sessions(readings: DataFrame, *, gap_ms: int = GAP_MS, block_ms: Blocks = 3_600_000) -> DataFrame:
    """Sessions per fryer in record time, split by gaps longer than ``gap_ms``."""
    return sessionize(
        readings, key="fryer", ts="record_ts", tiebreak="log_offset", gap_ms=gap_ms, block_ms=block_ms
    ).select(*SESSION_COLUMNS)


def with_closing(session_rows: DataFrame, *, gap_ms: int = GAP_MS) -> DataFrame:
    """Add ``closed``: whether the last reading plus the gap is at most the stream time.

    The stream time is the greatest record time, which is the greatest session end.
    """
    rows = materialize(session_rows)
    close_at = F.col("session_end") + F.expr(f"make_interval(0, 0, 0, 0, 0, 0, {gap_ms / 1000})")
    return rows.withColumn("closed", close_at <= rows.agg(F.max("session_end")).scalar())


def closed_sessions(readings: DataFrame, *, gap_ms: int = GAP_MS, block_ms: Blocks = 3_600_000) -> DataFrame:
    """Sessions whose last reading plus the gap is at most the stream time."""
    return with_closing(sessions(readings, gap_ms=gap_ms, block_ms=block_ms), gap_ms=gap_ms).where("closed").drop("closed")


def open_sessions(readings: DataFrame, *, gap_ms: int = GAP_MS, block_ms: Blocks = 3_600_000) -> DataFrame:
    """Sessions still open at the end of the input."""
    return with_closing(sessions(readings, gap_ms=gap_ms, block_ms=block_ms), gap_ms=gap_ms).where("NOT closed").drop("closed")


def in_key_range(df: DataFrame, lo: str, hi: str, key: str = "fryer") -> DataFrame:
    """Rows whose key lies in ``[lo, hi]``, comparing UTF-8 bytes (Spark's string order)."""
    return df.where(F.col(key).between(F.lit(lo), F.lit(hi)))


def daily_stats(session_rows: DataFrame) -> DataFrame:
    """Sessions, readings and longest session (ms) per fryer and UTC day of session start."""
    return session_rows.groupBy("fryer", utc_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("readings").cast("long").alias("readings"),
        F.max(F.unix_millis("session_end") - F.unix_millis("session_start")).alias("longest_ms"),
    )


def live_until(session_rows: DataFrame, readings: DataFrame, *, gap_ms: int = GAP_MS, block_ms: Blocks = 600_000) -> DataFrame:
    """Add ``live_until``: the first reading time at or after ``session_end + gap``.

    A session counts as live at time t when it started at or before t and
    the stream time at t is below its end plus the gap.  Stream time only
    grows, so that holds exactly until the first reading at or after
    ``end + gap`` arrives; null means the session never closes.  Found with a
    reverse running minimum over one global time order, split into blocks.
    """
    queries = session_rows.select(
        *SESSION_COLUMNS,
        (F.col("session_end") + F.expr(f"make_interval(0, 0, 0, 0, 0, 0, {gap_ms / 1000})")).alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("timestamp").alias("_v"),
    )
    marks = readings.select(F.col("record_ts").alias("_t"), F.lit(1).alias("_kind"), F.col("record_ts").alias("_v"))
    both = queries.unionByName(marks, allowMissingColumns=True)
    nxt = running(both, [Running("live_until", "_v", "min")], [], ["_t", "_kind"], time_block("_t", block_ms), reverse=True)
    return nxt.where(F.col("_kind") == 0).select(*SESSION_COLUMNS, "live_until")


def warnings(
    session_rows: DataFrame,
    readings: DataFrame,
    ticks: DataFrame,
    *,
    fryer_range: tuple[str, str] = FRYER_RANGE,
    gap_ms: int = GAP_MS,
    bucket_ms: int = 3_600_000,
    block_ms: Blocks = 600_000,
) -> DataFrame:
    """One warning per tick and live session of a fryer in range.

    Live intervals ``[session_start, live_until)`` are cut into time buckets
    and equi-joined with the ticks of the same bucket, so the join never
    compares all sessions with all ticks.
    """
    live = live_until(in_key_range(session_rows, *fryer_range), readings, gap_ms=gap_ms, block_ms=block_ms)
    last_tick = ticks.agg(F.max("tick_ts")).scalar()
    until = F.coalesce(F.col("live_until"), last_tick + F.expr("INTERVAL 1 MILLISECOND"))
    start_b = F.floor(F.unix_millis("session_start") / bucket_ms)
    end_b = F.floor((F.unix_millis(until) - 1) / bucket_ms)
    spans = live.where(until > F.col("session_start")).select(
        *SESSION_COLUMNS, until.alias("_until"), F.explode(F.sequence(start_b, end_b)).alias("_b")
    )
    t = ticks.select("tick_ts", F.floor(F.unix_millis("tick_ts") / bucket_ms).alias("_b"))
    hits = spans.join(t, "_b").where((F.col("tick_ts") >= F.col("session_start")) & (F.col("tick_ts") < F.col("_until")))
    minutes = whole_minutes(F.unix_millis("session_start"), F.unix_millis("tick_ts"))
    return hits.select(
        "tick_ts",
        "fryer",
        F.col("session_start").alias("session"),
        F.lit(WARNING_MESSAGE).alias("message"),
        tenths_text(tpm_tenths(minutes)).alias("tpm_prediction"),
    )


def scored_tests(tests: DataFrame, session_rows: DataFrame, *, gap_ms: int = GAP_MS) -> DataFrame:
    """Lab tests matched to the session live at the test, with the linear prediction.

    Sessions are cut into the UTC days they are live on, and tests join on
    (fryer, day) before the time condition, so a busy fryer's sessions are
    not all compared with each of its tests.
    """
    live_end = F.col("session_end") + F.expr(f"make_interval(0, 0, 0, 0, 0, 0, {gap_ms / 1000})")
    s = session_rows.select(
        F.col("fryer").alias("_fryer"), "session_start", live_end.alias("_live_end"),
        F.explode(F.sequence(utc_date("session_start"), utc_date(live_end))).alias("_day"),
    )
    t = tests.where(F.col("tpm").isNotNull()).select("test_id", "fryer", "tested_at", "tpm", utc_date("tested_at").alias("_tday"))
    j = t.join(s, (t["fryer"] == s["_fryer"]) & (t["_tday"] == s["_day"])).where(
        (F.col("session_start") <= F.col("tested_at")) & (F.col("tested_at") < F.col("_live_end"))
    )
    minutes = whole_minutes(F.unix_millis("session_start"), F.unix_millis("tested_at"))
    predicted = (minutes + F.lit(50)).cast("double") / F.lit(5.0)
    return j.select(
        "test_id", "fryer", "session_start", minutes.alias("minutes"), predicted.alias("predicted"),
        "tpm", (F.col("tpm") - predicted).alias("error"),
    )


def fit_wear_model(scored: DataFrame) -> DataFrame:
    """Least-squares slope and intercept of tpm against minutes, with the RMSE."""
    x, y = F.col("minutes").cast("double"), F.col("tpm")
    fit = scored.agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_distinct("minutes").alias("_xs"),
        F.covar_pop(x, y).alias("_cov"),
        F.var_pop(x).alias("_var"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    slope_c = F.when(F.col("_xs") >= 2, F.col("_cov") / F.col("_var"))
    params = fit.select("tests", slope_c.alias("slope"), (F.col("_my") - slope_c * F.col("_mx")).alias("intercept"))
    slope, intercept = params.select("slope").scalar(), params.select("intercept").scalar()
    rmse = scored.agg(F.sqrt(F.avg(F.pow(y - (intercept + slope * x), 2))).alias("rmse"))
    return params.select("slope", "intercept", "tests", rmse.scalar().alias("rmse"))


class SessionReplay(KeyedProcessor):
    """Replays the readings of one plain session of a fryer in arrival order, dropping those
    whose merged session would already be closed at the current stream time."""

    def __init__(self, gap_ms: int):
        self.gap = gap_ms

    def start(self, key) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        self.counts: list[int] = []

    def process(self, key, row):
        import bisect

        t, s = int(row["t_ms"]), int(row["s_ms"])
        hi = bisect.bisect_right(self.starts, t + self.gap)
        lo = hi
        while lo > 0 and self.ends[lo - 1] >= t - self.gap:
            lo -= 1
        m_start = min([t, *self.starts[lo:hi]])
        m_end = max([t, *self.ends[lo:hi]])
        if m_end + self.gap < s:
            return [{"kind": "dropped", "fryer": key[0], "log_offset": int(row["log_offset"]), "t_ms": t, "s_ms": s,
                     "start_ms": None, "end_ms": None, "readings": None}]
        n = sum(self.counts[lo:hi]) + 1
        self.starts[lo:hi] = [m_start]
        self.ends[lo:hi] = [m_end]
        self.counts[lo:hi] = [n]
        return []

    def finish(self, key):
        return [
            {"kind": "session", "fryer": key[0], "log_offset": None, "t_ms": None, "s_ms": None,
             "start_ms": a, "end_ms": b, "readings": n}
            for a, b, n in zip(self.starts, self.ends, self.counts)
        ]


REPLAY_SCHEMA = "kind string, fryer string, log_offset long, t_ms long, s_ms long, start_ms long, end_ms long, readings long"
REPLAY_COLUMNS = ["kind", "fryer", "log_offset", "t_ms", "s_ms", "start_ms", "end_ms", "readings"]


def timed_readings(readings: DataFrame, *, gap_ms: int = GAP_MS, block_offsets: int = 1 << 20, block_ms: Blocks = 3_600_000) -> DataFrame:
    """Readings with the stream time at their arrival, the start of their plain session, and whether they may be late.

    Stream time is a global running maximum in offset order, computed with offset blocks.  A reading can only be dropped
    when more than the idle gap lies between it and the stream time, as the session it joins ends no earlier.
    """
    timed = running(
        readings.select("fryer", "log_offset", F.unix_millis("record_ts").alias("t_ms")),
        [Running("s_ms", "t_ms", "max")],
        [],
        ["log_offset"],
        offset_block("log_offset", block_offsets),
    )
    marked = with_session_start(
        materialize(timed), key="fryer", ms="t_ms", tiebreak="log_offset", gap_ms=gap_ms, out="plain_ms", block_ms=block_ms)
    return marked.withColumn("may_be_late", F.col("t_ms") + gap_ms < F.col("s_ms"))


def readings_to_replay(timed: DataFrame) -> DataFrame:
    """The readings of plain sessions in which one may be late; the outcome of all other sessions is known."""
    late = timed.where("may_be_late").select("fryer", "plain_ms").distinct()
    return timed.join(late, ["fryer", "plain_ms"], "left_semi")


def replay(readings: DataFrame, *, gap_ms: int = GAP_MS, block_offsets: int = 1 << 20, block_ms: Blocks = 3_600_000) -> DataFrame:
    """Replay readings in offset order: final sessions and dropped readings, tagged by ``kind``.

    Readings more than the idle gap apart never share a session, whatever is dropped, so plain sessions (those of all
    readings in time order) are replayed apart from each other.  One without a possibly late reading is a final
    session as it is.  Only the readings of the others are streamed in order through :class:`SessionReplay`, one
    plain session after the other, so that a busy fryer's are spread over many tasks.
    """
    timed = materialize(timed_readings(readings, gap_ms=gap_ms, block_offsets=block_offsets, block_ms=block_ms))
    replayed = process_keyed(
        readings_to_replay(timed).select("fryer", "plain_ms", "log_offset", "t_ms", "s_ms"),
        key=["fryer", "plain_ms"],
        order=["log_offset"],
        make_processor=lambda: SessionReplay(gap_ms),
        schema=REPLAY_SCHEMA,
        columns=REPLAY_COLUMNS,
    )
    nothing = F.lit(None).cast("long")
    punctual = timed.groupBy("fryer", "plain_ms").agg(
        F.max("t_ms").alias("end_ms"), F.count(F.lit(1)).alias("readings"), F.bool_or("may_be_late").alias("_late"),
    ).where(~F.col("_late")).select(
        F.lit("session").alias("kind"), "fryer", nothing.alias("log_offset"), nothing.alias("t_ms"), nothing.alias("s_ms"),
        F.col("plain_ms").alias("start_ms"), "end_ms", "readings")
    return punctual.unionByName(replayed)


def replayed_sessions(replayed: DataFrame) -> DataFrame:
    return replayed.where(F.col("kind") == "session").select(
        "fryer",
        F.timestamp_millis("start_ms").alias("session_start"),
        F.timestamp_millis("end_ms").alias("session_end"),
        "readings",
    )


def dropped_readings(replayed: DataFrame) -> DataFrame:
    return replayed.where(F.col("kind") == "dropped").select(
        "log_offset",
        "fryer",
        F.timestamp_millis("t_ms").alias("record_ts"),
        F.timestamp_millis("s_ms").alias("stream_time"),
        (F.col("s_ms") - F.col("t_ms")).alias("lag_ms"),
    )


def readings_of(spark: SparkSession, tables_dir: str, key_range: tuple[str, str] | None = None) -> DataFrame:
    """Session readings, of the fryers in ``key_range`` if given; headers are conformed and
    filtered before redeliveries are removed, so that shuffle moves three columns of the
    kept readings only.  Copies are equal in all columns, which allows a hash aggregate."""
    readings = session_readings(conform(read_table(spark, tables_dir, "fryer_readings")))
    return (readings if key_range is None else in_key_range(readings, *key_range)).distinct()


def reading_block_ms(spark: SparkSession, tables_dir: str) -> int:
    """Block length for time-ordered work on readings, sized from the readings log."""
    return balanced_blocks(read_table(spark, tables_dir, "fryer_readings"), "record_ts")


def temperature_alerts(readings: DataFrame, *, within_ms: int = 86_400_000, least: int = 10, spreads: int = 4,
                       block_ms: Blocks = 3_600_000) -> DataFrame:
    """Readings more than ``spreads`` standard deviations from the mean of the fryer's earlier readings ``within_ms``.

    Readings exactly ``within_ms`` earlier are compared with, those at the same time aren't.  A reading with fewer than
    ``least`` earlier ones is no alert.

    Each reading asks twice for the fryer's count, sum and sum of squares so far, at its own time and at the start of the
    span before it; the difference describes the span.  So the work doesn't depend on how many readings a span holds,
    and the running sums are cut into blocks of time, as one fryer may have most readings.  Sums of whole degrees are
    exact, so a reading at the very limit is never an alert.
    """
    own = ["log_offset", "fryer", "store", "record_ts", "temperature"]
    at = F.unix_micros("record_ts")
    # Questions sort before the readings of the same time.
    event = F.explode(F.array(*[
        F.struct((at - before).alias("at"), F.lit(sign).alias("sign"), F.lit(kind).alias("kind"))
        for before, sign, kind in [(within_ms * 1000, -1, 0), (0, 1, 0), (0, 0, 1)]]))
    events = materialize(readings.select(*own, event.alias("_e")).select(
        *own, F.col("_e.at").alias("_at"), F.col("_e.kind").alias("_kind"), F.col("_e.sign").alias("_sign"),
        F.when(F.col("_e.kind") == 1, F.col("temperature").cast("decimal(10,0)")).alias("_value")))
    so_far = running(
        events,
        [Running("_n", "_value", "count"), Running("_sum", "_value", "sum"),
         Running("_squares", F.col("_value") * F.col("_value"), "sum")],
        ["fryer"], ["_at", "_kind"], millis_block(F.floor(F.col("_at") / 1000), block_ms))
    sums = so_far.where("_kind = 0").groupBy(*own).agg(*[
        F.sum(F.col("_sign") * F.col(c).cast(kind)).cast(kind).alias(c)
        for c, kind in [("_n", "decimal(12,0)"), ("_sum", "decimal(22,0)"), ("_squares", "decimal(26,0)")]])
    n, total = F.col("_n"), F.col("_sum")
    # Both sides of |temperature - mean| > spreads * deviation, times n and squared.
    off = n * F.col("temperature").cast("decimal(10,0)") - total
    variance = n * F.col("_squares") - total * total
    return sums.where((n >= least) & (off * off > spreads * spreads * variance)).select(
        *own, (total.cast("double") / n.cast("double")).alias("expected"),
        (F.sqrt(variance.cast("double")) / n.cast("double")).alias("spread"), n.cast("long").alias("compared"))


# Jobs over a folder of log tables.


def conform_fryer_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with typed header columns and a quarantine reason."""
    return conform(read_log(spark, tables_dir, "fryer_readings"))


def fryer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vegetable-oil sessions per fryer."""
    return sessions(readings_of(spark, tables_dir), block_ms=reading_block_ms(spark, tables_dir))


def closed_fryer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions closed by the end of the input."""
    return closed_sessions(readings_of(spark, tables_dir), block_ms=reading_block_ms(spark, tables_dir))


def open_fryer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions still open at the end of the input."""
    return open_sessions(readings_of(spark, tables_dir), block_ms=reading_block_ms(spark, tables_dir))


def fryer_sessions_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of fryers F901 to F999 (byte order)."""
    return sessions(readings_of(spark, tables_dir, FRYER_RANGE), block_ms=reading_block_ms(spark, tables_dir))


def fryer_temperature_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from their fryer's last 24 hours."""
    log = read_table(spark, tables_dir, "fryer_readings")
    readings = log.select("log_offset", "fryer", "store", "record_ts", "temperature").distinct()
    return temperature_alerts(readings, block_ms=reading_block_ms(spark, tables_dir))


def fryer_daily_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, readings and longest session per fryer and day."""
    return daily_stats(fryer_sessions(spark, tables_dir))


def oil_quality_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings at each clock tick for live sessions of fryers in range."""
    r = materialize(readings_of(spark, tables_dir))
    block = reading_block_ms(spark, tables_dir)
    s = materialize(sessions(in_key_range(r, *FRYER_RANGE), block_ms=block))
    return warnings(s, r, read_table(spark, tables_dir, "fryer_ticks"), block_ms=block)


def oil_tests_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab tests with the prediction for the session live at the test."""
    return scored_tests(read_table(spark, tables_dir, "oil_tests"), fryer_sessions(spark, tables_dir))


def fit_oil_wear_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares oil-wear model from the scored lab tests (scored once, then fitted)."""
    return fit_wear_model(materialize(oil_tests_scored(spark, tables_dir)))


def replay_outputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Replayed sessions, and the readings that the replay drops."""
    replayed = materialize(replay(readings_of(spark, tables_dir), block_ms=reading_block_ms(spark, tables_dir)))  # both outputs read it
    return {"": replayed_sessions(replayed), "dropped": dropped_readings(replayed)}


def fryer_sessions_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions rebuilt by replaying readings in arrival order."""
    return replayed_sessions(replay(readings_of(spark, tables_dir), block_ms=reading_block_ms(spark, tables_dir)))


def late_fryer_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings the replay drops because their session had closed."""
    return dropped_readings(replay(readings_of(spark, tables_dir), block_ms=reading_block_ms(spark, tables_dir)))


# SQL (DuckDB) stating the results of the jobs above.

_SESSION_READINGS_SQL = """
WITH f AS (SELECT DISTINCT * FROM fryer_readings),
c AS (SELECT log_offset, fryer, record_ts,
        list_filter(headers, lambda h: h.key = 'oil_type') AS o,
        list_filter(headers, lambda h: h.key = 'os_version') AS v,
        list_filter(headers, lambda h: h.key = 'precision') AS p
      FROM f)
SELECT log_offset, fryer, record_ts FROM c
WHERE len(o) > 0 AND len(v) > 0 AND len(p) > 0
  AND v[-1].value IS NOT NULL AND p[-1].value IS NOT NULL AND o[-1].value = 'VEGETABLE'::BLOB
"""

_SESSION_IDS_SQL = f"""
WITH r AS ({_SESSION_READINGS_SQL}),
g AS (SELECT *, CASE WHEN lag(record_ts) OVER w IS NULL
                      OR epoch_us(record_ts) - epoch_us(lag(record_ts) OVER w) > 900000000 THEN 1 ELSE 0 END AS new
      FROM r WINDOW w AS (PARTITION BY fryer ORDER BY record_ts, log_offset))
SELECT *, sum(new) OVER (PARTITION BY fryer ORDER BY record_ts, log_offset ROWS UNBOUNDED PRECEDING) AS sid FROM g
"""

FRYER_SESSIONS_SQL = f"""
SELECT fryer, min(record_ts) AS session_start, max(record_ts) AS session_end, count(*) AS readings
FROM ({_SESSION_IDS_SQL}) GROUP BY fryer, sid
"""

CLOSED_FRYER_SESSIONS_SQL = f"""
SELECT * FROM ({FRYER_SESSIONS_SQL})
WHERE session_end + INTERVAL 15 MINUTE <= (SELECT max(record_ts) FROM ({_SESSION_READINGS_SQL}))
"""

OPEN_FRYER_SESSIONS_SQL = f"""
SELECT * FROM ({FRYER_SESSIONS_SQL})
WHERE session_end + INTERVAL 15 MINUTE > (SELECT max(record_ts) FROM ({_SESSION_READINGS_SQL}))
"""

FRYER_SESSIONS_IN_RANGE_SQL = f"""
SELECT * FROM ({FRYER_SESSIONS_SQL}) WHERE fryer >= 'F901' AND fryer <= 'F999'
"""

FRYER_TEMPERATURE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT log_offset, fryer, store, record_ts, temperature FROM fryer_readings),
p AS (SELECT r.*, b.temperature AS earlier FROM r JOIN r b ON r.fryer = b.fryer
      AND b.record_ts >= r.record_ts - INTERVAL 24 HOUR AND b.record_ts < r.record_ts)
SELECT log_offset, fryer, store, record_ts, temperature, avg(earlier) AS expected, stddev_pop(earlier) AS spread,
  count(*) AS compared
FROM p GROUP BY ALL
HAVING count(*) >= 10 AND (count(*) * temperature - sum(earlier)) ** 2
  > 16 * (count(*) * sum(earlier::BIGINT * earlier) - sum(earlier) ** 2)
"""

FRYER_DAILY_SESSION_STATS_SQL = f"""
SELECT fryer, timezone('UTC', session_start)::DATE AS day, count(*) AS sessions, sum(readings)::BIGINT AS readings,
  max(epoch_us(session_end) // 1000 - epoch_us(session_start) // 1000) AS longest_ms
FROM ({FRYER_SESSIONS_SQL}) GROUP BY ALL
"""

# At tick t a session is live when it started by t and its last reading up to t,
# plus 15 minutes, is after the greatest reading time up to t.
OIL_QUALITY_WARNINGS_SQL = f"""
WITH r AS ({_SESSION_IDS_SQL}),
s AS (SELECT fryer, sid, min(record_ts) AS session_start FROM r
      WHERE fryer >= 'F901' AND fryer <= 'F999' GROUP BY fryer, sid),
st AS (SELECT t.tick_ts, s.fryer, s.sid, s.session_start FROM fryer_ticks t JOIN s ON s.session_start <= t.tick_ts),
e AS (SELECT st.*, rr.record_ts AS end_t FROM st ASOF JOIN r rr
      ON rr.fryer = st.fryer AND rr.sid = st.sid AND rr.record_ts <= st.tick_ts),
g AS (SELECT t.tick_ts, a.record_ts AS s_t FROM fryer_ticks t ASOF JOIN r a ON a.record_ts <= t.tick_ts)
SELECT e.tick_ts, e.fryer, e.session_start AS session,
  'The oil quality is below the requirement.' AS message,
  (((epoch_us(e.tick_ts) // 1000 - epoch_us(e.session_start) // 1000) // 60000 + 50) * 2 // 10)::VARCHAR || '.' ||
  (((epoch_us(e.tick_ts) // 1000 - epoch_us(e.session_start) // 1000) // 60000 + 50) * 2 % 10)::VARCHAR AS tpm_prediction
FROM e JOIN g USING (tick_ts)
WHERE e.end_t + INTERVAL 15 MINUTE > g.s_t
"""

OIL_TESTS_SCORED_SQL = f"""
WITH s AS ({FRYER_SESSIONS_SQL}),
m AS (SELECT t.test_id, t.fryer, s.session_start, t.tpm,
        (epoch_us(t.tested_at) // 1000 - epoch_us(s.session_start) // 1000) // 60000 AS minutes
      FROM oil_tests t JOIN s ON s.fryer = t.fryer AND s.session_start <= t.tested_at
        AND t.tested_at < s.session_end + INTERVAL 15 MINUTE
      WHERE t.tpm IS NOT NULL)
SELECT test_id, fryer, session_start, minutes, (minutes + 50) / 5.0 AS predicted, tpm,
  tpm - (minutes + 50) / 5.0 AS error
FROM m
"""

FIT_OIL_WEAR_MODEL_SQL = f"""
WITH m AS ({OIL_TESTS_SCORED_SQL}),
f AS (SELECT CASE WHEN count(DISTINCT minutes) >= 2 THEN regr_slope(tpm, minutes) END AS slope,
             CASE WHEN count(DISTINCT minutes) >= 2 THEN regr_intercept(tpm, minutes) END AS intercept,
             count(*) AS tests FROM m)
SELECT slope, intercept, tests,
  (SELECT sqrt(avg(pow(tpm - (f.intercept + f.slope * minutes), 2))) FROM m) AS rmse
FROM f
"""
