"""Session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the shop workload on any cluster size: adaptive execution re-plans joins
# and coalesces small shuffle partitions at run time, and skewed join partitions (one customer
# can hold a large share of all carts) are split.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cartwright",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, checkpoints and streaming state below it. When the setting is
    missing on a local session (a laptop or a test), a fresh folder is created and registered;
    on a cluster a missing setting is an error, because a machine-local folder would not be
    visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="cartwright-")
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = shared_dir(spark)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/cartwright/{job}/{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', for local paths and filesystem URIs alike."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def local_path(path: str) -> str | None:
    """The local filesystem path of ``path``, or None when it is a remote URI."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


class scoped_conf:
    """Temporarily set SQL settings on a session, restoring the previous values afterwards.

    Use it around eager work (writes, checkpoints) whose plans need a different optimizer
    setting; lazily returned DataFrames are planned later, outside the scope.
    """

    def __init__(self, spark: SparkSession, settings: dict[str, str]):
        self.spark = spark
        self.settings = settings
        self.saved: dict[str, str | None] = {}

    def __enter__(self):
        for key, value in self.settings.items():
            self.saved[key] = self.spark.conf.get(key, None)
            self.spark.conf.set(key, value)
        return self.spark

    def __exit__(self, *exc):
        for key, value in self.saved.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
        return False


# Typed loads are wide projections of many conditional conversions; inferring constraints
# over them costs more planning time than the load itself and enables no useful rewrite.
LOAD_PLANNING = {"spark.sql.constraintPropagation.enabled": "false"}


def cut_lineage(df):
    """Materialize ``df`` once into the shared checkpoint folder and return the checkpointed frame.

    The rows are persisted while the checkpoint is written, so the plan runs once instead of
    once for the count and again for the files; the cache is released afterwards. Later work
    reads the checkpoint files and never recomputes the original lineage, even after an
    executor is lost.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
