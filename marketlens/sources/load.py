"""Loading the raw tables: full load with quarantine, restartable load, preflight.

Every table is read with its declared schema. Rows whose timestamp text is
present but invalid, and CSV records that do not fit the schema, go to a
``<table>_quarantine`` table beside the loaded one, such records with their text,
so no row is silently lost and the staged timestamps can be trusted.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import invalid_timestamp_text
from marketlens.sources.raw import MALFORMED, read_raw_table
from marketlens.sources.schemas import RAW_TABLE_DDL, RAW_TABLES, TIMESTAMP_TEXT_COLUMNS
from marketlens.sources.storage import fingerprints_by, folder_has_content, register_table, table_location
from marketlens.session import shuffle_partitions

RAW_DATABASE = "marketlens_raw"
QUARANTINE_SUFFIX = "_quarantine"

# Order-keyed tables are stored bucketed by order_id: the items-orders join and
# the per-order aggregates of payments and reviews then read co-partitioned
# files instead of shuffling the largest tables.
BUCKET_COLUMN = {
    "shop_orders": "order_id",
    "shop_order_items": "order_id",
    "shop_order_payments": "order_id",
    "shop_order_reviews": "order_id",
}


def default_buckets(spark: SparkSession) -> int:
    """One bucket per shuffle partition, so bucketed and shuffled sides line up."""
    return shuffle_partitions(spark)


def quarantine_condition(table: str) -> Column:
    """True for rows of ``table`` holding invalid, non-NULL timestamp text."""
    checks = [invalid_timestamp_text(c) for c in TIMESTAMP_TEXT_COLUMNS.get(table, ())]
    return reduce(lambda a, b: a | b, checks) if checks else F.lit(False)


FLAG = "_quarantined"


def flagged_rows(spark: SparkSession, source_root: str, table: str, source_format: str) -> DataFrame:
    """All source rows of ``table``, with the flag that says which are quarantined."""
    rows = read_raw_table(spark, source_root, table, source_format, malformed=True)
    return rows.withColumn(FLAG, quarantine_condition(table) | F.col(MALFORMED).isNotNull())


# The bucket count is part of the folder's path, so a table can never be
# registered with another count than its files were written with.
BUCKETS = "_buckets"


def split_locations(spark: SparkSession, database: str, table: str,
                    location_root: str | None, buckets: int) -> tuple[str, str]:
    """Folders of the loaded and the quarantined rows of one raw table.

    Both are halves of one write partitioned by the quarantine flag, so a load
    reads its source once.
    """
    base = f"{table_location(spark, database, table, location_root)}/{BUCKETS}={buckets}"
    return f"{base}/{FLAG}=false", f"{base}/{FLAG}=true"


def _register_halves(spark: SparkSession, table: str, database: str, location_root: str | None,
                     buckets: int) -> tuple[DataFrame, DataFrame]:
    good_path, bad_path = split_locations(spark, database, table, location_root, buckets)
    ddl = RAW_TABLE_DDL[table]
    good = register_table(spark, database, table, good_path, ddl, BUCKET_COLUMN.get(table), buckets)
    bad = register_table(spark, database, table + QUARANTINE_SUFFIX, bad_path, f"{ddl}, {MALFORMED} STRING")
    return good, bad


def _load_one(spark: SparkSession, source_root: str, table: str, database: str,
              location_root: str | None, buckets: int | None = None,
              source_format: str = "parquet") -> tuple[int, int]:
    """Load one table in a single pass over its source; return (loaded, quarantined) rows.

    Every row is flagged once and written once into the half of the table its
    flag selects; both counts are observed during that write.
    """
    buckets = buckets or default_buckets(spark)
    flagged = flagged_rows(spark, source_root, table, source_format).withColumn(BUCKETS, F.lit(buckets))
    obs = Observation(f"load_{table}_{uuid.uuid4().hex[:8]}")
    counted = flagged.observe(obs, F.count_if(~F.col(FLAG)).alias("loaded"), F.count_if(F.col(FLAG)).alias("bad"))
    bucket = BUCKET_COLUMN.get(table)
    if bucket:
        # Each task then holds whole buckets and writes one file for each, not one per task and bucket.
        counted = counted.repartition(buckets, bucket)
    writer = counted.write.mode("overwrite").format("parquet").partitionBy(BUCKETS, FLAG)
    if bucket:
        writer = writer.bucketBy(buckets, bucket).sortBy(bucket)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    split_name = f"`{database}`.`{table}__split`"
    writer.option("path", table_location(spark, database, table, location_root)).saveAsTable(split_name)
    spark.sql(f"DROP TABLE IF EXISTS {split_name}")
    _register_halves(spark, table, database, location_root, buckets)
    return int(obs.get["loaded"]), int(obs.get["bad"])


def load_raw_tables(spark: SparkSession, source_root: str, database: str = RAW_DATABASE,
                    location_root: str | None = None, buckets: int | None = None,
                    parallelism: int = 4, source_format: str = "parquet") -> DataFrame:
    """Load all nine raw tables, replacing earlier content; report rows per table.

    Each table is read once and written by the executors straight from its
    source files, up to ``parallelism`` tables at a time as concurrent Spark
    jobs; only the row counts, observed during the writes, reach the
    driver. Read the loaded tables back with ``RawTables.from_catalog(spark,
    database)``; quarantined rows are in ``<table>_quarantine``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {t: pool.submit(_load_one, spark, source_root, t, database, location_root, buckets,
                                  source_format)
                   for t in RAW_TABLES}
        results = {t: f.result() for t, f in futures.items()}
    report = [(t, good + bad, good, bad) for t, (good, bad) in results.items()]
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint")


def _stored_state(spark: SparkSession, table: str, base: str) -> tuple[dict, int | None]:
    """Fingerprints of a stored table's halves and the bucket count of its files.

    A table that cannot be read, such as one with a truncated file, counts as not stored.
    """
    if not folder_has_content(spark, base):
        return {}, None
    halves = spark.read.schema(f"{RAW_TABLE_DDL[table]}, {MALFORMED} string, {BUCKETS} int, {FLAG} boolean").parquet(base)
    try:
        counts = [r[0] for r in halves.select(BUCKETS).distinct().collect()]
        return (fingerprints_by(halves.drop(BUCKETS), FLAG), counts[0]) if len(counts) == 1 else ({}, None)
    except (PySparkException, Py4JJavaError):
        return {}, None


def resume_raw_load(spark: SparkSession, source_root: str, database: str = RAW_DATABASE,
                    location_root: str | None = None, buckets: int | None = None,
                    source_format: str = "parquet", parallelism: int = 4) -> DataFrame:
    """Load only the raw tables that are missing or incomplete; keep complete ones.

    Each table is judged on its own by comparing order-independent
    fingerprints of its stored halves (loaded and quarantined, read together
    in one scan) with those of the rows a full load would store (one scan of
    the source, grouped by the quarantine flag), so a run interrupted at any
    point is finished by the next one and the stored tables always end equal
    to those of :func:`load_raw_tables`. A half never written counts as empty.
    A table with nothing stored is loaded without a comparison. Up to
    ``parallelism`` tables are handled at a time as concurrent Spark jobs.
    """
    buckets = buckets or default_buckets(spark)
    empty = (0, 0, 0)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def state(t: str) -> tuple[dict, int | None]:
        return _stored_state(spark, t, table_location(spark, database, t, location_root))

    def resume(t: str, found: tuple[dict, int | None]) -> tuple[str, str, int]:
        stored, written_buckets = found
        if stored:
            expected = fingerprints_by(flagged_rows(spark, source_root, t, source_format), FLAG)
            if all(stored.get(flag, empty) == expected.get(flag, empty) for flag in (False, True)):
                _register_halves(spark, t, database, location_root, written_buckets or buckets)
                return t, "kept", expected.get(False, empty)[0]
        loaded, bad = _load_one(spark, source_root, t, database, location_root, buckets, source_format)
        # An empty table that has nothing stored was complete before.
        return t, "loaded" if stored or loaded or bad else "kept", loaded

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        # Looking for missing folders fails inside Spark, which the row counters of running loads would log.
        states = list(pool.map(state, RAW_TABLES))
        report = list(pool.map(resume, RAW_TABLES, states))
    return spark.createDataFrame(report, "table_name string, action string, rows bigint")


def check_sources(spark: SparkSession, source_root: str, expected: tuple[str, ...] = RAW_TABLES,
                  source_format: str = "parquet") -> DataFrame:
    """Preflight: for each expected raw table, whether it is present and readable.

    Readability is probed by reading at most one row with the declared schema.
    """
    report = []
    for t in expected:
        present, readable = True, False
        try:
            read_raw_table(spark, source_root, t, source_format).limit(1).collect()
            readable = True
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in (e.getCondition() or "") or "Path does not exist" in str(e):
                present = False
        except Exception:
            readable = False
        report.append((t, present, readable))
    return spark.createDataFrame(report, "table_name string, present boolean, readable boolean")


def check_catalog_sources(spark: SparkSession, database: str,
                          expected: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Preflight against stored tables: each expected table present in ``database`` and readable.

    Presence comes from the catalog's table list (names compared exactly);
    readability from reading at most one row.
    """
    present_names = {t.name for t in spark.catalog.listTables(database)} if spark.catalog.databaseExists(
        database) else set()
    report = []
    for t in expected:
        present = t in present_names
        readable = False
        if present:
            try:
                spark.table(f"`{database}`.`{t}`").limit(1).collect()
                readable = True
            except Exception:
                readable = False
        report.append((t, present, readable))
    return spark.createDataFrame(report, "table_name string, present boolean, readable boolean")
