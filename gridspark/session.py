"""Where jobs write: the shared folder the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables, checkpoints and stream state.

    ``spark.checkpoint.dir`` when set; otherwise the context's checkpoint folder; otherwise the
    session's warehouse folder, which the cluster shares for managed tables.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir", None)
        if d:
            d = d.rstrip("/") + "/_gridspark_checkpoints"
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``sc.checkpoint`` at the shared folder so ``DataFrame.checkpoint()`` can cut lineage there."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def output_dir(spark: SparkSession, *parts: str, run_id: str | None = None) -> str:
    """A folder under the shared folder for one job's output; a fresh run id when none is given."""
    base = os.path.join(shared_dir(spark), "gridspark", *parts)
    return os.path.join(base, run_id) if run_id is not None else os.path.join(base, uuid.uuid4().hex)


# Settings suited to these jobs on a large cluster.  The library never sets them itself;
# pass them to the session builder (or spark-submit --conf) when creating the session.
RECOMMENDED_CONF = {
    # Re-plan at stage boundaries: coalesce small shuffle partitions, split skewed ones, and
    # switch a join to broadcast only when the measured side is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Daily interval sets are aggregated by ObjectHashAggregate; keep the hash path for many groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Scan splits near the advisory shuffle size.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state for deduplication lives in RocksDB, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder_with_recommended_conf(builder):
    """Apply ``RECOMMENDED_CONF`` to a ``SparkSession.Builder``."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder
