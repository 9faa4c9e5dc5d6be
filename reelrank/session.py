"""Session helpers: building a session and locating the shared work folder.

Written tables, published versions and lineage checkpoints all live below the
folder the cluster names in ``spark.checkpoint.dir``. Where it is not set,
they live below the configured warehouse folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "reelrank", master: str | None = None,
                  checkpoint_dir: str | None = None, **conf: str) -> SparkSession:
    """Create or get a session with settings suited to these jobs.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run
    time; the session time zone is UTC because every timestamp in the data is.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Remove a checkpoint's files once nothing refers to it any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if checkpoint_dir:
        settings[CHECKPOINT_CONF] = checkpoint_dir
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder: ``spark.checkpoint.dir``, else the context's
    checkpoint folder, else the warehouse folder the session is set to."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext._jsc.sc().conf().get(CHECKPOINT_CONF, "")
    if not path:
        path = spark.sparkContext.getCheckpointDir() or ""
    return (path or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint`` and ALS checkpointing use the shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = shared_dir(spark) + "/_lineage"
    sc.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for a job's written tables."""
    return "/".join([shared_dir(spark), *parts])


def run_id(*parts: str) -> str:
    """Stable short name for an output, from its inputs' paths."""
    return hashlib.md5("|".join(parts).encode()).hexdigest()[:10]


def dataset_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path below the shared folder for what a job makes of the tables in
    ``data_dir``; jobs over other tables never write there."""
    return work_path(spark, f"tables-{run_id(data_dir.rstrip('/'))}", *parts)
