import os
import tempfile

import pytest

from keyline.plans import logs, words
from keyline.sources.logs import read_table
from keyline.sources.schemas import LOGS, log_schema
from tests.helpers import assert_same_rows

CASES = [(logs.log_health_report, logs.LOG_HEALTH_REPORT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


def test_declared_schemas_are_those_of_the_files(spark, tables):
    for name in LOGS:
        assert log_schema(name) == spark.read.parquet(f"{tables}/{name}.parquet").schema


def test_lateness_example_over_tiny_blocks(spark):
    # Records made up for the test: (partition, offset, minute); offset 2 is delivered twice.
    rows = [(0, 1, 0), (0, 2, 5), (0, 2, 5), (0, 3, 1), (0, 4, 5), (1, 5, 3), (1, 9, 2), (1, 700, 1)]
    df = spark.createDataFrame(rows, "log_partition int, log_offset long, minute int").selectExpr(
        "'feed' AS table_name", "log_partition", "log_offset", "timestamp_micros(minute * 60000000 + 1) AS record_ts")
    for size in (2, 1 << 20):
        got = {r.log_partition: r for r in logs.partition_health(df, block_offsets=size).collect()}
        assert (got[0].records, got[0].redeliveries, got[0].late_records, got[0].max_lag_ms) == (4, 1, 1, 240000)
        assert (got[1].records, got[1].last_offset, got[1].late_records, got[1].max_lag_ms) == (3, 700, 2, 120000)


def test_segments_change_nothing(spark, tables):
    """A log in a file, a folder of part files and an older segment without a column reads as one log."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = spark.read.parquet(f"{tables}/text_lines.parquet")
    lines.where("log_offset % 3 = 0").repartition(4).write.parquet(f"{out}/text_lines.parquet")
    lines.where("log_offset % 3 = 1").drop("line_key").coalesce(1).write.parquet(f"{out}/_single")
    single = next(name for name in os.listdir(f"{out}/_single") if name.endswith(".parquet"))
    os.rename(f"{out}/_single/{single}", f"{out}/text_lines-0001.parquet")
    lines.where("log_offset % 3 = 2").withColumn("undeclared", lines["line"]).write.parquet(f"{out}/text_lines-0002.parquet")
    got = read_table(spark, out, "text_lines")
    assert got.schema == lines.schema and got.count() == lines.count()
    health = [logs.partition_health(df.selectExpr("'text_lines' AS table_name", "log_partition", "log_offset", "record_ts"))
              for df in (got, lines)]
    assert sorted(map(tuple, health[0].collect())) == sorted(map(tuple, health[1].collect()))
    assert_same_rows(words.word_count(spark, out), tables, words.WORD_COUNT_SQL)
