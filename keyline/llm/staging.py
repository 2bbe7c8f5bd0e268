"""Intermediate tables that several steps read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from keyline.session import run_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back; Spark removes the shuffle files of the write as soon as it is done."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP)
        else:
            conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder (``spark.checkpoint.dir``) and read it back.

    Later steps then read the written rows: nothing is computed twice, and a lost
    executor costs a re-read.  The folder is scratch space; whoever owns it clears it.
    """
    return _write(df, run_folder(df.sparkSession, name))


@contextmanager
def staged_briefly(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """:func:`staged`, for a large table that only the ``with`` block reads: its folder is removed at the end."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    try:
        yield _write(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
