"""Session helpers: building a session and locating the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every job assumes: naive timestamps are never shifted, adaptive
#: execution re-plans joins and splits skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tarmac") -> SparkSession:
    """A local-mode session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder reliable checkpoints and intermediate tables go to.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as is. Only a local-mode session without that setting gets a private
    temporary folder, because a machine-local folder is useless on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-ckpt-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return sc.getCheckpointDir()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs rely on and make checkpoints possible."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # keeps the per-flight row limit before the shuffle at any seat capacity
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(2**31 - 1))
    checkpoint_dir(spark)
    return spark
