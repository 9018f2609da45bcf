"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, label: str) -> str:
    """A folder for one table of one run, under the session's checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{base.rstrip('/')}/corpus/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once and read back: later steps don't compute it again, even after losing executors.

    Unlike a checkpoint, the stored table has columns that can be pruned and a size that
    Spark knows when it chooses a join.
    """
    path = shared_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(text_digest: Column) -> Column:
    """Names a row by its text and doc_id, also where the id is NULL."""
    return F.concat_ws("/", text_digest.cast("string"), F.col("doc_id").cast("string"))


def one_row_per_key(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in the column ``_key`` of ``keys``; of rows with the same key, one."""
    found = docs.select(key.alias("_key"), F.struct("*").alias("document")).join(keys, "_key", "left_semi")
    again = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return found.withColumn("_again", again).filter("_again = 1").select("document.*")
