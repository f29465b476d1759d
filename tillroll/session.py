"""Session settings and the shared work area.

Jobs that must write (report directories, catalog tables, stream checkpoints
and sinks) write under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage visible to every executor. Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on; ``build_session`` applies them and callers
# with their own session can apply them with ``configure``.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tillroll",
                  conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime-settable recommended settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs and checkpoints.

    This is the folder named by ``spark.checkpoint.dir``. When a session has
    none, the session's warehouse folder (where Spark keeps managed tables,
    shared storage on a cluster) is used instead, and the checkpoint folder is
    set to a ``_checkpoints`` folder inside it so ``DataFrame.checkpoint``
    works too.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints")
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/tillroll-{purpose}-{uuid.uuid4().hex[:12]}"


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it began this checkpoint folder.

    Batch numbers start at 0 again with a new checkpoint; together with this id
    they name a batch for good.
    """
    return spark.read.schema("id string").json(f"{checkpoint.rstrip('/')}/metadata").first().id


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; storage errors are raised, not taken for a no."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
