"""Session settings and the shared work folder.

Stateful jobs (loads, streams, staged rewrites) keep their tables under a
warehouse folder. When none is given they use a fresh folder inside the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), which every
executor can reach; a machine-local folder is only chosen for local sessions
that have no checkpoint folder, as in tests.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Broadcasts happen only where a size is known: explicit broadcasts after a
# bounded row count, and adaptive execution's conversion of a join whose
# side measured small at runtime. Planner estimates from file sizes (which
# compressed Parquet understates) never pick a broadcast on their own.
RECOMMENDED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  conf: dict[str, str] | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    ``shuffle_partitions`` is the number of partitions a shuffle starts with.
    Adaptive execution coalesces them to about 64 MB each, so on a large
    cluster it should be generous: roughly the largest shuffle's size divided
    by 64 MB (about 20,000 for a 1 TB shuffle), so no task has to spill.
    """
    builder = SparkSession.builder.appName(app_name)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    Reads ``spark.checkpoint.dir`` from the session. Only a local session
    without one gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so jobs can cut lineage and keep their state there"
            )
        root = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root."""
    return posixpath.join(shared_root(spark), "ledgerline", f"{label}-{uuid.uuid4().hex[:12]}")


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared root and read it back.

    This cuts the lineage like a reliable checkpoint, but computes ``df``
    only once and keeps its rows in Parquet, so lost executors never force a
    recomputation of what came before.
    """
    from ledgerline.plans.scratch import stage_at

    return stage_at(df, fresh_dir(df.sparkSession, label))
