"""Session settings and the shared folder jobs write to.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared, durable location), so
they survive the loss of executors.  Only a local-mode session without that
setting gets a fresh private folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Small inputs still split across all cores; large inputs are split by
    # spark.sql.files.maxPartitionBytes as usual.
    "spark.sql.files.openCostInBytes": str(1 << 20),
}


_LOCAL_DIRS: dict[str, str] = {}


def build_session(
    master: str = "local[*]",
    app: str = "sirena",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume (UI off, AQE on, UTC).

    Shuffle partitions are the cluster's own setting unless given; a local session gets 8.
    """
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and the tables the jobs write.

    It is ``spark.checkpoint.dir``.  When that is unset, a local-mode
    session gets one fresh private folder for its lifetime; any other master
    is an error, because a machine-local folder is not reachable from a
    cluster's executors.
    """
    configured = _configured_dir(spark)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    app = sc.applicationId
    if app not in _LOCAL_DIRS:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="sirena-work-")
    return _LOCAL_DIRS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: checkpoints go under ``work_dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(f"{work_dir(spark)}/checkpoints")
    return sc.getCheckpointDir() or f"{work_dir(spark)}/checkpoints"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{work_dir(spark)}/sirena-runs/{job}-{uuid.uuid4().hex[:12]}"
