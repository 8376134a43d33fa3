"""Session settings and the shared work folder.

Jobs that land intermediate or published data need a folder every executor
can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
it is read from the session and never replaced.  Only when it is unset (a
local session, a test) does :func:`work_root` make a private folder and
register it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  AQE re-plans joins from runtime
# sizes (broadcast when a side turns out small, split skewed partitions) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    # streaming state (first-landing flags, hourly windows) kept off-heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "shiprisk", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def object_store_conf(endpoint: str, access_key: str, secret_key: str,
                      path_style: bool = True) -> dict[str, str]:
    """Session settings for an S3-compatible object store reached through S3A
    (custom endpoint, caller-supplied keys, path-style addressing)."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when the session has none."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def work_root(spark: SparkSession) -> str:
    """Shared folder for data the jobs land; set up only when the session lacks one."""
    root = checkpoint_dir(spark)
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="shiprisk-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/shiprisk-runs/{job}/{uuid.uuid4().hex}"
