"""Shared working folders for jobs that write intermediate or final output.

Jobs that must write (CSV and Parquet outputs, model folders, stream checkpoints, the
model registry) place their files under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by every executor, unlike a machine-local
temporary directory, so written tables survive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session names no such folder: a job cannot pick a
    safe location on its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root, for one run of one job."""
    return f"{shared_root(spark)}/prepflow/{label}/{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def materialize(df, label: str = "materialized"):
    """Write ``df`` once as Parquet under the shared folder and continue from the written copy.

    Used before a query makes several passes over the same intermediate table (statistics,
    then the output): the passes read the written columns instead of recomputing the
    upstream shuffle each time, and a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
