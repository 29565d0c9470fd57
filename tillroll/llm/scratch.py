"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the checkpoint folder of the cluster.

    Without a configured checkpoint folder a local session gets a temporary one;
    on a cluster that is an error, because executors could not see its files.
    """
    base = checkpoint_dir(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        base = spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/table-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    Everything after this call starts from the files, so that a lost executor
    never recomputes what came before, and several consumers read one result.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
