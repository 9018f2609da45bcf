"""Where jobs store tables and files, and how they replace them.

Stored tables are Parquet folders registered as external catalog tables, so
they can be replaced in place on every run and re-registered by any later
session. Locations default to a folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``), which a cluster points at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for job output."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (shared storage) or pass a location")
    return f"{base.rstrip('/')}/marketlens"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never used folder under the shared root for one run's output."""
    return f"{shared_root(spark)}/{label}/run-{uuid.uuid4().hex}"


def table_location(spark: SparkSession, database: str, name: str, location_root: str | None = None) -> str:
    return f"{(location_root or shared_root(spark)).rstrip('/')}/{database}/{name}"


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", **options) -> int:
    """Replace ``path`` with ``df`` and return the number of rows written.

    The count is observed while writing, so the data is not read twice.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt).options(
        **options).save(path)
    return int(obs.get["rows"])


def register_table(spark: SparkSession, database: str, name: str, path: str, ddl: str | None = None,
                   bucket_by: str | None = None, buckets: int | None = None) -> DataFrame:
    """(Re-)register the Parquet folder at ``path`` as ``database.name`` and return it.

    With a column list (``ddl``) the folder may be missing and then reads as an
    empty table. A bucketed table needs its column list and bucket spec, so
    that joins and aggregates on the bucket column keep skipping their shuffle
    in any later session.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    columns = f"({ddl}) " if ddl else ""
    bucketing = (f"CLUSTERED BY (`{bucket_by}`) SORTED BY (`{bucket_by}`) INTO {buckets} BUCKETS "
                 if bucket_by else "")
    spark.sql(f"CREATE TABLE `{database}`.`{name}` {columns}USING parquet {bucketing}LOCATION '{path}'")
    return spark.table(f"`{database}`.`{name}`")


def store_table(df: DataFrame, database: str, name: str, location_root: str | None = None,
                bucket_by: str | None = None, buckets: int | None = None) -> int:
    """Replace the stored table ``database.name`` with ``df``; return its row count.

    With ``bucket_by`` the rows are hash-bucketed on that column into
    ``buckets`` buckets and sorted within each, the layout Spark reuses to join
    and group on the column without a shuffle.
    """
    spark = df.sparkSession
    path = table_location(spark, database, name, location_root)
    if not bucket_by:
        rows = write_counted(df, path)
        register_table(spark, database, name, path)
        return rows
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format("parquet")
     .bucketBy(buckets, bucket_by).sortBy(bucket_by).option("path", path).saveAsTable(f"`{database}`.`{name}`"))
    return int(obs.get["rows"])


def folder_has_content(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` exists and holds at least one (non-hidden) file."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    except AnalysisException:
        return False
    return files.select("path").limit(1).count() > 0


def hashed_columns(names: list[str]) -> list[Column]:
    """What a row's hash covers. Hashes skip NULLs, so which columns are NULL is hashed as well."""
    return [F.col(c) for c in names] + [F.concat(*[F.isnull(c).cast("int").cast("string") for c in names])]


def row_digest(names: list[str]) -> list[Column]:
    """Two independent hashes of a row: 128 bits that stand for it where its values aren't needed, NULLs included."""
    columns = hashed_columns(names)
    return [F.xxhash64(*columns).alias("digest_1"), F.xxhash64(F.lit("second"), *columns).alias("digest_2")]


def table_fingerprint(df: DataFrame) -> tuple:
    """Order-independent fingerprint of a table's rows: count and two hash sums.

    Equal multisets of rows always give equal fingerprints; different ones
    collide only with negligible probability. One aggregate with a map-side
    partial step, so it costs a single scan.
    """
    cols = hashed_columns(df.columns)
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("bigint")).alias("h2"),
    ).first()
    return (row["n"], row["h1"] or 0, row["h2"] or 0)


def fingerprints_by(df: DataFrame, flag: str) -> dict:
    """:func:`table_fingerprint` of each group of rows sharing a value of ``flag``, in one scan."""
    cols = hashed_columns([c for c in df.columns if c != flag])
    rows = df.groupBy(flag).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("bigint")).alias("h2"),
    ).collect()
    return {r[flag]: (r["n"], r["h1"] or 0, r["h2"] or 0) for r in rows}
