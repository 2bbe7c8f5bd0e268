import tempfile

from keyline.sources.sinks import list_batch_ids, read_batches, read_compacted, write_batch


def test_batches_are_stored_once_and_compacted(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    b0 = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long")
    b1 = spark.createDataFrame([("a", 2)], "k string, v long")
    write_batch(b0, path, 0)
    write_batch(b1, path, 1)
    write_batch(b1, path, 1)  # a retried batch replaces its earlier attempt
    assert list_batch_ids(spark, path) == [0, 1]
    assert read_batches(spark, path).count() == 3
    assert sorted(tuple(r) for r in read_compacted(spark, path, ["k"]).collect()) == [("a", 2), ("b", 1)]
