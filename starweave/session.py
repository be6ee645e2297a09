"""Session settings the jobs rely on, and where jobs keep intermediate output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes.  Time parts are taken in UTC, AQE re-plans joins
# and shuffle sizes at run time (and splits skewed join partitions).  Most jobs store
# text, which this codec packs far better than the default one.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on (UTC time zone, AQE, compression)."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment to storage every executor
    sees; it is an error to run there without it.  Only a local session (as in
    tests) without the setting gets a private folder, registered as the
    checkpoint directory for the rest of the session.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local context (Spark Connect)
        sc = None
    root = (sc.getCheckpointDir() if sc else None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = sc.master if sc else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name shared storage on a cluster")
        root = tempfile.mkdtemp(prefix="starweave-")
        if sc is None:
            spark.conf.set("spark.checkpoint.dir", root)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
