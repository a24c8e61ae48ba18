"""Session helpers: where jobs may write their intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor sees (HDFS, object
    store); jobs write checkpoints and intermediate tables below it. Without
    the setting this is the session's checkpoint folder; a local session that
    has none (a test, say) gets a fresh local one, so later calls agree.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and context.getCheckpointDir() is None and (not context.master.startswith("local") or context.master.startswith("local-cluster")):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="tessera-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder below the shared root, for one run."""
    return f"{shared_root(spark)}/tessera-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as Parquet below the shared root and return it read back.

    Cuts lineage: later actions read the written files instead of recomputing
    the plan, and the files survive a lost executor, unlike cached blocks.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
