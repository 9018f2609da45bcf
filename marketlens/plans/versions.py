"""Stored marts in whole versions, of which readers always get exactly one.

Tables of a version are written to folders of their own. Only when all of them are complete
is the version entered in the ledger, a small table with one row per entry that names every
table's folder. The newest entry says which version is current. A run that stops before its
entry leaves folders that nobody reads, so the earlier version stays current and whole, and
running again gives what an undisturbed run gives.

Folders never change once they are in the ledger. A table that a new version leaves as it
was is entered with its earlier folder, and returning to an earlier version is one more
entry. One run at a time may write; any number may read.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from marketlens.plans.build import BUILD_WAVES, DEFAULT_PARALLELISM
from marketlens.plans.marts import MART_NAMES
from marketlens.plans.model import MarketModel
from marketlens.sources.storage import write_counted

LEDGER = "entry bigint, version int, tables array<struct<name:string,path:string,rows:bigint>>"

#: Folder and row count of each table.
Tables = dict[str, tuple[str, int]]


def ledger(spark: SparkSession, location: str) -> list[Row]:
    """The entries from first to last: one for each stored version and each return to one."""
    try:
        return spark.read.schema(LEDGER).parquet(f"{location.rstrip('/')}/ledger").orderBy("entry").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def enter(spark: SparkSession, location: str, version: int, tables: Tables) -> None:
    """Make ``version`` current. The entry is one row in one file, so readers see all of it or nothing."""
    entries = ledger(spark, location)
    row = (entries[-1]["entry"] + 1 if entries else 1, version, [(name, *table) for name, table in tables.items()])
    spark.createDataFrame([row], LEDGER).coalesce(1).write.mode("append").parquet(f"{location.rstrip('/')}/ledger")


def new_folder(location: str) -> str:
    """A folder for the tables of one run."""
    return f"{location.rstrip('/')}/tables/{uuid.uuid4().hex}"


def write_tables(frames: Mapping[str, DataFrame], folder: str, parallelism: int = DEFAULT_PARALLELISM) -> Tables:
    """Write independent tables, several at a time, and count their rows on the way."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = {name: pool.submit(write_counted, df, f"{folder}/{name}") for name, df in frames.items()}
        return {name: (f"{folder}/{name}", rows.result()) for name, rows in counts.items()}


def write_marts(spark: SparkSession, model: MarketModel, folder: str) -> Tables:
    """Write the nine marts; those that depend on others read them from ``folder``."""
    tables = {}
    for wave in BUILD_WAVES:
        tables |= write_tables({name: model.get(name) for name in wave}, folder)
        for name in wave:
            model.__dict__[name] = spark.read.parquet(tables[name][0])
    return tables


def store_version(spark: SparkSession, location: str, tables: Tables) -> int:
    """Enter complete tables as a new version, which becomes the current one; returns its number."""
    if missing := set(MART_NAMES) - tables.keys():
        raise ValueError(f"a version needs all nine marts; missing: {', '.join(sorted(missing))}")
    version = max((e["version"] for e in ledger(spark, location)), default=0) + 1
    enter(spark, location, version, tables)
    return version


def version_tables(spark: SparkSession, location: str, version: int | None = None) -> Tables:
    """Folders and row counts of a version's tables; of the current version unless another is named."""
    entries = [e for e in ledger(spark, location) if version in (None, e["version"])]
    if not entries:
        raise LookupError(f"no version {'' if version is None else version} is stored at {location}")
    return {t["name"]: (t["path"], t["rows"]) for t in entries[-1]["tables"]}


def read_version(spark: SparkSession, location: str, version: int | None = None) -> dict[str, DataFrame]:
    """All tables of one version, by name. What is read stays the same when a later version is stored."""
    return {name: spark.read.parquet(path) for name, (path, _) in version_tables(spark, location, version).items()}


def return_to(spark: SparkSession, location: str, version: int) -> None:
    """Make an earlier version current again, without building or copying anything."""
    enter(spark, location, version, version_tables(spark, location, version))


def list_versions(spark: SparkSession, location: str) -> DataFrame:
    """One row per version and mart: version, mart, rows, and whether readers get this version."""
    entries = ledger(spark, location)
    current = entries[-1]["version"] if entries else None
    stored = {e["version"]: e["tables"] for e in entries}
    rows = [(v, t["name"], t["rows"], v == current) for v, tables in stored.items() for t in tables if t["name"] in MART_NAMES]
    return spark.createDataFrame(rows, "version int, mart string, rows bigint, current boolean")
