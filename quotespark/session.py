"""Session settings the library relies on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings that results depend on.

    Quote times are instants; a UTC session zone makes UTC-day buckets and
    hour truncation independent of where the job runs.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A snapshot body that names a coin twice keeps the later entry.
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written tables.

    A cluster names it in ``spark.checkpoint.dir``. Only when the setting is
    absent (a local session, a test) is a fresh folder created and set.
    """
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError(f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share.")
        path = tempfile.mkdtemp(prefix="quotespark-")
        spark.conf.set(CHECKPOINT_DIR_CONF, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{path.rstrip('/')}/rdd-checkpoints")
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "quotespark", cores: str = "*") -> SparkSession:
    """A local session for scripts and tests: UI off, UTC, adaptive execution.

    Executors run inside the driver's JVM here, so its heap (set at launch,
    ``QUOTESPARK_DRIVER_MEMORY``, default 8g) is the memory of every task.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", os.environ.get("QUOTESPARK_DRIVER_MEMORY", "8g"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", os.environ.get("QUOTESPARK_SHUFFLE_PARTITIONS", "8"))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    return configure(spark)
