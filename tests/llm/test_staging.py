import time
from pathlib import Path

from pyspark.sql import functions as F

from keyline.llm.staging import staged, staged_briefly


def shuffle_files(spark) -> int:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().iterator()
    count = 0
    while files.hasNext():
        count += files.next().getName().startswith("shuffle_")
    return count


def test_written_tables_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = staged(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    for _ in range(50):
        if shuffle_files(spark) <= before:
            break
        time.sleep(0.1)
    assert shuffle_files(spark) <= before
    assert rows.count() == 7


def test_brief_tables_go_after_their_use(spark):
    with staged_briefly(spark.range(10), "brief") as rows:
        folder = Path(rows.inputFiles()[0].removeprefix("file:")).parent
        assert rows.count() == 10 and folder.exists()
    assert not folder.exists()
