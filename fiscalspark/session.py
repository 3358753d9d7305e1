"""Session helpers.

The library never creates folders of its own on a cluster: checkpoints go to
``spark.checkpoint.dir`` as configured by the cluster.  Only when the setting
is absent (local runs and tests) does :func:`ensure_checkpoint_dir` set one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_local_session(app_name: str = "fiscalspark", cores: str = "*",
                        shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is designed for."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the configured checkpoint folder, setting ``fallback`` only when unset."""
    current = checkpoint_dir(spark)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set(CHECKPOINT_KEY, fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def use_checkpoint_folder(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable.

    The cluster's ``spark.checkpoint.dir`` is always preferred.  Only a
    session without one (a local run) gets a fresh scratch folder.
    """
    current = checkpoint_dir(spark)
    if current:
        return ensure_checkpoint_dir(spark, current)
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"Set {CHECKPOINT_KEY} to a folder that all machines of the cluster share.")
    return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="fiscalspark-checkpoints-"))


def written_once(df: DataFrame) -> DataFrame:
    """``df`` computed once into a table in the shared checkpoint folder, and read from there.

    Unlike an eager ``checkpoint()`` this computes the plan a single time, and
    later plans know the table's true size, so small tables are broadcast.
    """
    path = f"{use_checkpoint_folder(df.sparkSession).rstrip('/')}/shared-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
