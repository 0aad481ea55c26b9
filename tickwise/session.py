"""Session settings and the shared working folder.

Jobs that write (tables, stream sinks, checkpoints) place their output under
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared storage on a cluster; a machine-local folder would not survive the
loss of an executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew
# splitting, and the JSON partial-result behaviour that nulls only the field
# with the wrong JSON type.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (dedup keys, open windows, rolling prices) can outgrow
    # memory; RocksDB keeps it on local disk with checkpointed snapshots.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commit only the changes of each micro-batch instead of full snapshots.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Target bytes per shuffle partition before adaptive coalescing.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(shuffled_bytes: int, cores: int) -> dict[str, str]:
    """Shuffle settings for a job that shuffles about ``shuffled_bytes``.

    Starts with enough partitions that each holds about 256 MB (never fewer
    than the cores), and lets adaptive execution coalesce small ones and split
    skewed ones at run time. Decoded ticks are narrow (about 60 bytes), so a
    100 TB topic of ~1 KB records shuffles roughly 6 TB after decoding.
    """
    partitions = max(cores, -(-shuffled_bytes // SHUFFLE_PARTITION_BYTES))
    return {
        # Input splits of this size decode to well under the shuffle target.
        "spark.sql.files.maxPartitionBytes": str(SHUFFLE_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def build_session(app_name: str = "tickwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the per-session settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set (to shared storage) and this raises when it is
    not: jobs never fall back to a machine-local folder there. A local-mode
    session, where every task runs on this machine, gets a scratch folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.fullmatch(r"local(\[.*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickwise-local-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{checkpoint_root(spark)}/tickwise/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new folder and read them back, so later steps start from files that outlive any executor."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
