"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: exact decimal arithmetic (ANSI), timestamps
# without a zone shift, adaptive execution for runtime join selection, skew
# splitting and partition coalescing.  Dimension lookups are broadcast on a
# checked row count (operators.joins); other sides only under Spark's size
# checks: the planner's estimate (10 MB) or, at run time, a finished stage's
# measured output (32 MB).  Beyond them joins stay sort-merge.  Shuffled order
# lines take some forty times their compressed size once sorted and grouped, so
# tasks are merged only up to 16 MB.
SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}
START_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Merging never splits a partition, so tables of any size start with many: 200 are the
# most that Spark writes without holding and sorting the rows first.
TABLE_PARTITIONS = 200


def build_session(master: str | None = None, app_name: str = "kerbside",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession, start_partitions: int | None = None) -> None:
    """Apply the runtime-settable part of SESSION_SETTINGS to a live session.

    Shuffles start with ``start_partitions`` before small ones are merged, or else with the
    session's own number.
    """
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    if start_partitions:
        spark.conf.set(START_PARTITIONS, str(start_partitions))
    else:
        spark.conf.unset(START_PARTITIONS)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Tables that jobs write, streaming checkpoints and lineage cuts all live
    below it, so every executor sees them.  On a local master with no setting
    a fresh temporary folder is taken and recorded in the session; on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        root = tempfile.mkdtemp(prefix="kerbside-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder below the work root that no earlier run has used."""
    return f"{work_root(spark)}/kerbside/{purpose}/{uuid.uuid4().hex}"

