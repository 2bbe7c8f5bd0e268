"""Health of the logs themselves: sizes, redeliveries and late records of every partition."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.ordered import Running, offset_block, running
from keyline.session import materialize
from keyline.sources.logs import read_table
from keyline.sources.schemas import LOGS


def partition_health(rows: DataFrame, *, block_offsets: int = 1 << 20) -> DataFrame:
    """One row per log and partition of ``rows`` (table_name, log_partition, log_offset, record_ts; with redeliveries).

    A record is late when an earlier one of its partition has a greater record time.  That running maximum is cut into
    blocks of offsets, so a log with a single partition is still spread over many tasks.
    """
    records = materialize(rows.groupBy("table_name", "log_partition", "log_offset", "record_ts")
                          .agg(F.count(F.lit(1)).alias("_copies")))
    timed = running(
        records,
        [Running("_newest", "record_ts", "max", include_self=False)],
        ["table_name", "log_partition"],
        ["log_offset"],
        offset_block("log_offset", block_offsets),
    )
    lag = F.unix_micros("_newest") - F.unix_micros("record_ts")
    return timed.groupBy("table_name", "log_partition").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("redeliveries"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
        F.count(F.when(lag > 0, 1)).alias("late_records"),
        F.expr("coalesce(max(greatest(unix_micros(_newest) - unix_micros(record_ts), 0)), 0) div 1000").alias("max_lag_ms"),
    )


# Jobs over a folder of log tables.


def log_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, redeliveries, offsets, times and lateness of every partition of the eleven logs."""
    parts = [read_table(spark, tables_dir, name).select(
        F.lit(name).alias("table_name"), "log_partition", "log_offset", "record_ts") for name in LOGS]
    return partition_health(reduce(DataFrame.unionByName, parts))


# SQL (DuckDB) stating the results of the jobs above.

_ALL_LOGS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, log_partition, log_offset, record_ts FROM {name}" for name in LOGS)

LOG_HEALTH_REPORT_SQL = f"""
WITH a AS ({_ALL_LOGS_SQL}),
r AS (SELECT *, count(*) AS copies FROM a GROUP BY ALL),
t AS (SELECT *, epoch_us(max(record_ts) OVER (PARTITION BY table_name, log_partition ORDER BY log_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(record_ts) AS lag FROM r)
SELECT table_name, log_partition, count(*) AS records, (sum(copies) - count(*))::BIGINT AS redeliveries,
  min(log_offset) AS first_offset, max(log_offset) AS last_offset, min(record_ts) AS first_ts, max(record_ts) AS last_ts,
  count(*) FILTER (WHERE lag > 0) AS late_records, coalesce(max(greatest(lag, 0)), 0) // 1000 AS max_lag_ms
FROM t GROUP BY ALL
"""
