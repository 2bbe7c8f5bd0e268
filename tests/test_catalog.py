import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keyline.catalog import JOBS, run_job
from keyline.plans import fryers, meals, sales, trips
from keyline.sources.sinks import list_batch_ids, read_upserted


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name,ingest,sale", [
    ("order_to_sale_json", sales.ingest_order_json, sales.order_to_sale_json),
    ("order_to_sale_protobuf", sales.ingest_order_protobuf, sales.order_to_sale_messages),
])
def test_sales_and_undecodable_messages(spark, tables, out, name, ingest, sale):
    run_job(JOBS[name], spark, tables, f"{out}/sales")
    assert _rows(spark.read.parquet(f"{out}/sales")) == _rows(sale(spark, tables))
    wrong = ingest(spark, tables).where("reason IS NOT NULL").select("log_offset", "message_key", "schema_id", "reason")
    assert _rows(spark.read.parquet(f"{out}/sales_quarantine")) == _rows(wrong) != []


def test_trip_counts_and_their_updates(spark, tables, out):
    run_job(JOBS["daily_short_trips"], spark, tables, f"{out}/trips")
    assert _rows(spark.read.parquet(f"{out}/trips")) == _rows(trips.daily_short_trips(spark, tables))
    assert _rows(spark.read.parquet(f"{out}/trips_changes")) == _rows(trips.daily_short_trip_changes(spark, tables))


def test_replayed_sessions_and_dropped_readings(spark, tables, out):
    run_job(JOBS["fryer_sessions_replay"], spark, tables, f"{out}/sessions")
    assert _rows(spark.read.parquet(f"{out}/sessions")) == _rows(fryers.fryer_sessions_replay(spark, tables))
    assert _rows(spark.read.parquet(f"{out}/sessions_dropped")) == _rows(fryers.late_fryer_readings(spark, tables)) != []


def test_favourite_meals_are_upserted(spark, tables, out):
    job, path, logs = JOBS["current_favourite_meal"], f"{out}/meals", f"{out}/logs"
    updates = spark.read.parquet(f"{tables}/profile_updates.parquet")
    middle = updates.selectExpr("percentile(log_offset, 0.9)").first()[0]
    updates.where(F.col("log_offset") <= middle).write.parquet(f"{logs}/profile_updates.parquet")
    run_job(job, spark, logs, path)
    first = {r.user_name: r.log_offset for r in read_upserted(spark, path, ["user_name"], ["log_offset"]).collect()}
    run_job(job, spark, logs, path)
    assert list_batch_ids(spark, path) == [0]  # nothing changed
    updates.where(F.col("log_offset") > middle).write.parquet(f"{logs}/profile_updates-1.parquet")
    run_job(job, spark, logs, path)
    want = {r.user_name: r for r in meals.current_favourite_meal(spark, tables).collect()}
    table = read_upserted(spark, path, ["user_name"], ["log_offset"])
    assert {r.user_name: r for r in table.select("user_name", "meal", "log_offset").collect()} == want
    written = {r.user_name for r in spark.read.parquet(f"{path}/batch_id=1").collect()}
    assert written == {user for user, row in want.items() if first.get(user) != row.log_offset}
    assert 0 < len(written) < len(first)


def test_every_job_writes(spark, out):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name, job in JOBS.items():
        run_job(job, spark, small, f"{out}/{name}")
        assert os.path.exists(f"{out}/{name}/batch_id=0/_SUCCESS" if job.upsert else f"{out}/{name}/_SUCCESS"), name
