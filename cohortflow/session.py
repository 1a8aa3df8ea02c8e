"""Spark session settings and the shared work folder.

The operators are plain DataFrame code, so they run on any session. These
settings are the ones the library is tuned for: adaptive execution (runtime
coalescing, skew-join splitting and size-checked broadcast conversion), one
wall clock (UTC, matching the zone-free timestamps) and no web UI.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Spark removes a checkpoint's files once nothing refers to the data.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "cohortflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    It comes from ``spark.checkpoint.dir`` or the context's checkpoint dir.
    Only a local-mode session without one gets a fresh folder of its own,
    because there the local disk is the only disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="cohortflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint root."""
    run = uuid.uuid4().hex[:12]
    return os.path.join(checkpoint_root(spark), "cohortflow", *parts, run)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from it.

    For derived tables that several later passes read (reduced value counts,
    per-patient arms, the feature table of Table 1): the upstream plan runs
    once instead of once per pass, the plan stays small, and a lost executor
    re-reads the written files instead of recomputing the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
