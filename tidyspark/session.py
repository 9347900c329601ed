"""Session helpers: a tuned builder and the shared checkpoint folder.

The library never owns the cluster's session; these helpers only fill in
settings a job relies on when the caller has not set them.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a cleaning job wants: adaptive execution re-plans joins and
# coalesces partitions from runtime sizes, and splits skewed partitions
# (one upload may hold a large share of all lines).
TUNED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidyspark") -> SparkSession:
    """A session for local runs and tests; clusters pass their own session."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in TUNED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("TIDYSPARK_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a local one only when unset.

    On a cluster, ``spark.checkpoint.dir`` names a shared folder and is used as is.
    A local session without one (tests, notebooks) gets a fresh folder under the
    system temp directory; on a cluster that folder would not be shared, so it is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    active = spark.sparkContext.getCheckpointDir()
    if configured:
        if not active:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if active:
        return active
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="tidyspark-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    For a result that several later steps read: it is computed once, survives lost executors, and
    leaves nothing cached.
    """
    folder = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
