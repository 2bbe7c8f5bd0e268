"""Log tables: reading them (batch or stream) and removing redeliveries.

A log table is one Parquet dataset per topic.  Every record carries
``log_partition``, ``log_offset`` (unique per record, larger means later) and
``record_ts``.  Delivery is at-least-once, so a record may appear several
times as exact copies that share ``log_offset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyline.sources.schemas import log_schema

OFFSET = "log_offset"


def log_path(tables_dir: str, name: str) -> str:
    """Path pattern of a log: ``<name>.parquet`` plus segments ``<name>-*.parquet``, each a file or a folder."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with all segments appended to it, a log with its declared schema."""
    schema = log_schema(name)
    return (spark.read.schema(schema) if schema else spark.read).parquet(log_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Read the log ``name`` from ``tables_dir`` as a file stream.

    Segments appended later are picked up in later micro-batches, oldest first.  Logs have their declared schema, so
    the stream never infers types from a partial batch.  All files that are there make one batch
    unless ``files_per_batch`` limits them; only logs whose files are in offset order may be limited.
    """
    reader = spark.readStream.schema(log_schema(name) or read_table(spark, tables_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(log_path(tables_dir, name))


def dedupe_log(df: DataFrame, offset: str = OFFSET, *, tasks: int | None = None) -> DataFrame:
    """Keep one row per record: copies of a redelivered record share ``offset``.

    Rows with different offsets are never merged, even if all else is equal.
    Offsets are spread evenly over the log, so the shuffle on the offset is
    free of skew, and Spark removes copies map-side before it shuffles.
    ``tasks`` is the number of tasks for a log too large for Spark's own.
    """
    return (df if tasks is None else df.repartition(tasks, offset)).dropDuplicates([offset])


def read_log(spark: SparkSession, tables_dir: str, name: str, where=None) -> DataFrame:
    """Read a log table with redeliveries removed.

    Copies of a record are equal in every column, so a row filter gives the
    same result before or after removing copies.  ``where`` is applied first:
    Parquet can then skip data, and the dedupe shuffle moves fewer rows.
    """
    df = read_table(spark, tables_dir, name)
    if where is not None:
        df = df.where(where)
    return dedupe_log(df)
