"""Session helpers: the shared folder for checkpoints and staged outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, staged tables and job outputs that must survive the loss of
    an executor go there.  The folder is read from the running session and is
    never invented here: a cluster names it, and tests set it themselves.
    """
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        folder = None
    if not folder:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if not folder:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; name a shared folder for checkpoints"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/keyline/{job}/{uuid.uuid4().hex}"


def set_default_session_options(spark: SparkSession) -> None:
    """Options every job relies on: UTC times and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and read it back (a reliable checkpoint).

    Used where one intermediate result feeds several branches of a plan: the
    branches then read the written copy instead of recomputing its shuffles,
    and a lost executor costs a re-read, not a recomputation of the lineage.
    """
    shared_folder(df.sparkSession)  # fail early with a clear message when no folder is set
    return df.checkpoint(eager=True)


# Settings for large clusters: adaptive execution picks the partition count at
# run time from the data (coalescing small partitions, splitting skewed join
# partitions), so the initial shuffle partition count is set high.
CLUSTER_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

ROCKSDB_PROVIDER = CLUSTER_OPTIONS["spark.sql.streaming.stateStore.providerClass"]
DEFAULT_PROVIDER_SUFFIX = "HDFSBackedStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless another store is chosen.

    Large keyed state (seen offsets, per-user meals, per-key sums) then does
    not have to fit in the executors' heap.  A query restarted from a
    checkpoint keeps the store it was started with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, "")
    if not current or current.endswith(DEFAULT_PROVIDER_SUFFIX):
        spark.conf.set(key, ROCKSDB_PROVIDER)
