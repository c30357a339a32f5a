"""Session settings and the shared working folder.

Jobs that write intermediate tables or streaming checkpoints put them under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never on a
machine-local disk.  Only a local session without that setting gets a fresh
temporary folder, which is also registered as its checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are tuned for; each can be overridden by the caller.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "postlens", **conf: str) -> SparkSession:
    """A session with the defaults above plus ``conf`` (dots written as '_')."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **{k.replace("_", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a temporary one only for local sessions."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder; jobs keep their state there"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postlens-"))
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "postlens", f"{name}-{uuid.uuid4().hex}")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, cutting
    its lineage so that a lost executor does not recompute the whole plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
