"""Intermediate tables that survive lost executors.

A table that several branches read, or whose rows must not change when a task is run again,
is written once to the folder that ``spark.checkpoint.dir`` names, which all executors share.
The files stay there until that folder is cleaned, because lazily built results read them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from .. import session


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; only a session without one gets a new local folder."""
    if session.checkpoint_dir(spark) is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(session.checkpoint_dir(spark))
    return spark.sparkContext.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back."""
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` in a reliable checkpoint, which Spark can clean up by itself; for small tables."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
