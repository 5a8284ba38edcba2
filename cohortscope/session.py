"""Session helpers: a local session for tests and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"

# Local work folders made for sessions that name no shared folder, by application id.
_LOCAL_WORK_DIRS: dict[str, str] = {}


def local_session(cores: int = 8, app: str = "cohortscope") -> SparkSession:
    """A local session configured like a small cluster: AQE on, UI off, UTC clock."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``. Only when the
    session names none (a local run or a test) is a fresh local folder made and set.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None) or _LOCAL_WORK_DIRS.get(spark.sparkContext.applicationId)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {WORK_DIR_CONF} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="cohortscope-")
    _LOCAL_WORK_DIRS[spark.sparkContext.applicationId] = local
    try:
        spark.conf.set(WORK_DIR_CONF, local)
    except Exception:
        pass  # some deployments refuse runtime changes to core settings; the folder is remembered above
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder under the work folder that no earlier run has used."""
    return os.path.join(work_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
