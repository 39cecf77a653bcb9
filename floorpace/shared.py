"""Folders for intermediate tables that every executor can reach.

An executor can be lost at any time, so state that later steps read again is
written below the cluster's shared checkpoint folder, never to a local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session without that setting or a checkpoint folder gets a
    temporary folder; on a cluster, whose machines share none, that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir has to name a folder that all machines share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="floorpace-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path of its own for one run, below the shared folder; nothing is there yet."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str, partition_by: tuple[str, ...] = (), dealt: bool = False) -> DataFrame:
    """Write a DataFrame to a table in the shared folder and read it back.

    This cuts the lineage: later steps read files instead of running the plan
    again, and a lost executor costs only its own running tasks. The table
    stays until the owner of the folder clears it, since the returned DataFrame
    reads it lazily. With ``partition_by`` rows are brought together by those
    columns first, so a partition has few files; large ones are split. With ``dealt``
    they are together already and are written by the tasks that hold them.
    """
    path = new_folder(df.sparkSession, purpose)
    if partition_by:
        (df if dealt else df.hint("rebalance", *partition_by)).write.partitionBy(*partition_by).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
