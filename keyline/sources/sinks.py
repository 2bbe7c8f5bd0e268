"""Outputs that stay correct when a batch is retried.

Streaming jobs write each micro-batch into its own folder ``batch_id=N``
with overwrite, so writing the same batch again replaces it and never adds
a second copy.  A keyed output is read back compacted: the row of the
latest batch per key (see :func:`read_compacted`).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.tables import latest_per_key
from keyline.session import materialize


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, *, partition_by: list[str] | None = None) -> None:
    """Write one batch into its own folder, replacing an earlier attempt."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(batch_folder(path, batch_id))


def batch_writer(path: str, *, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch with :func:`write_batch`."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id, partition_by=partition_by)

    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batches written under ``path``, with their ``batch_id`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema + ", batch_id long")
    return reader.parquet(path)


def read_compacted(spark: SparkSession, path: str, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """The latest row per key over all batches (by ``batch_id``, then ``order``)."""
    return latest_per_key(read_batches(spark, path), keys, ["batch_id", *(order or [])]).drop("batch_id")


def upsert_table(df: DataFrame, path: str, keys: list[str], order: list[str]) -> int | None:
    """Bring the keyed table at ``path`` up to date with ``df`` and return the number of the folder written.

    Only rows whose key is new, or that come after the table's row of their key in ``order``, are written, into a
    folder of their own; without any, nothing is.  ``df`` has one row per key.  A run that breaks off leaves no complete
    folder, and the next one writes it again.  :func:`read_upserted` reads the table.
    """
    spark = df.sparkSession
    done = list_batch_ids(spark, path)
    changed = df
    if done:
        old = read_upserted(spark, path, keys, order).select(*keys, F.struct(*order).alias("_old"))
        same = reduce(Column.__and__, [df[key].eqNullSafe(old[key]) for key in keys])
        changed = df.join(old, same & (F.struct(*[df[name] for name in order]) <= old["_old"]), "left_anti")
    changed = materialize(changed)
    if changed.isEmpty():
        return None
    number = max(done, default=-1) + 1
    write_batch(changed, path, number)
    return number


def read_upserted(spark: SparkSession, path: str, keys: list[str], order: list[str]) -> DataFrame:
    """The rows of a table kept by :func:`upsert_table`: the last in ``order`` of each key."""
    done = list_batch_ids(spark, path)
    rows = spark.read.parquet(path).where(F.col("batch_id") <= max(done, default=-1)).drop("batch_id")
    return latest_per_key(rows, keys, order)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end (its ``_SUCCESS`` marker is there)."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def list_batch_ids(spark: SparkSession, path: str, prefix: str = "batch_id=") -> list[int]:
    """Ids of the complete folders ``<prefix>N`` under ``path`` (those with a ``_SUCCESS`` marker)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name[len(prefix):]))
    return sorted(ids)
