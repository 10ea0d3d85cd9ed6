"""Where jobs put the tables they write and the data they checkpoint.

A cluster names one shared folder in ``spark.checkpoint.dir``.  Every job
writes its tables under a fresh run folder inside it, so a job never
overwrites or deletes data it did not create in the same run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, wiring it into the SparkContext.

    The folder comes from the running context or from the
    ``spark.checkpoint.dir`` setting.  Only a local session may fall back to
    a folder of its own; on a cluster a machine-local folder would be lost
    with its executor, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and sc.master.startswith("local"):
        # A local session is one machine: a fresh local folder is shared by
        # every task of it.  Clusters must name a shared folder.
        configured = tempfile.mkdtemp(prefix="likeness-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor "
            "can reach (for example on HDFS or object storage)"
        )
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/likeness/{job}/{uuid.uuid4().hex}"


def table_versions(spark: SparkSession, root: str, last_table: str) -> tuple[list[str], int]:
    """The complete version folders under ``root`` in order, and the highest number of any version.

    Versions are called v00000001 and so on.  One is complete once ``last_table``,
    the table written last, is.
    """
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = new_path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(new_path(root)):
        return [], 0
    names = sorted(s.getPath().getName() for s in fs.listStatus(new_path(root)))
    complete = [f"{root}/{n}" for n in names if fs.exists(new_path(f"{root}/{n}/{last_table}/_SUCCESS"))]
    return complete, int(names[-1][1:]) if names else 0


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and restart lineage from it.

    Used where a later step needs the exact same rows twice (positions derived
    from partition layout) or where an iterative job would otherwise grow an
    unbounded plan.  A reliable checkpoint survives the loss of executors.
    """
    shared_dir(df.sparkSession)
    # Keep the rows while they are written: a reliable checkpoint otherwise
    # computes its input twice (once to count, once to write).
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
