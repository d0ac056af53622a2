"""Session helpers: a sensible local session and the shared work folder.

Jobs that cut lineage or keep streaming progress write below the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that setting must be
configured; only a local session falls back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "playrec", cores: int | str = "*", **conf: str) -> SparkSession:
    """A local session sized for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the session if it is unset.

    A local session without the setting gets a new temporary folder; any
    other master must name a shared folder, because executors on other
    machines could not read a machine-local one.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _is_spark_subdir(current) else current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="playrec-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def _is_spark_subdir(path: str) -> bool:
    # setCheckpointDir appends a random UUID folder to the configured path.
    tail = path.rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
    except ValueError:
        return False
    return True


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root for one run of job ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/playrec/{name}-{uuid.uuid4().hex[:12]}"
