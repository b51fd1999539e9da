"""Where jobs put the tables they store and the state their streams keep.

The shared folder is the session's checkpoint directory (`spark.checkpoint.dir`), which a
cluster points at storage every executor can reach. Each run writes under a fresh
subfolder so concurrent runs never overwrite each other's output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When none is configured and Spark runs in local mode, a fresh local folder is set as the
    checkpoint directory; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job `name`."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def staged(frame: DataFrame, name: str) -> DataFrame:
    """The rows of `frame`, computed once and kept as Parquet in a new folder for `name`.

    Like `settled`, for wide tables: columns are compressed, and later steps read only those
    they use. The folder stays until the shared folder is cleared.
    """
    spark, folder = frame.sparkSession, run_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def settled(frame: DataFrame) -> DataFrame:
    """The rows of `frame`, computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs no recomputation of what came
    before. Spark removes the files when the result is no longer referenced, if
    `spark.cleaner.referenceTracking.cleanCheckpoints` is set.
    """
    spark = frame.sparkSession
    folder = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return frame.checkpoint()
