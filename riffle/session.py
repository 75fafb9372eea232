"""Session construction and cluster settings shared by jobs and tests."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: instants in UTC, adaptive execution so skewed
# joins are split and small sides are broadcast only after their size is measured.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "riffle",
                  extra: dict[str, str] | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or fetch a session with the defaults above.

    `checkpoint_dir` is applied only when the cluster has not named a shared
    folder in spark.checkpoint.dir; on a cluster that setting always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not configured_checkpoint_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    current = configured_checkpoint_dir(spark)
    if current:
        spark.sparkContext.setCheckpointDir(current)
    return spark


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, or None."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return current or None


def trial_folder(spark: SparkSession) -> str:
    """A temporary folder for a local session that names no checkpoint folder. On a cluster
    each machine would write to its own disk, so the setting is needed there."""
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix="riffle-")


def run_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder for one run, under the shared checkpoint folder. It holds the
    run's result; delete it once that has been read."""
    return posixpath.join(configured_checkpoint_dir(spark) or trial_folder(spark), f"{name}-{uuid.uuid4().hex}")
