"""Full rebuild of the marts, the quality gate after it, and the exports that read them.

``run_build`` stages the raw tables (exposed as temporary views for ad-hoc SQL),
stores the nine marts as tables in their own database in dependency order, and
then evaluates the quality suite over the stored marts, storing its report as
the table ``quality_report`` beside them. Each mart is written
once and read back by its dependants, so no upstream plan runs twice.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.marts import MART_NAMES
from marketlens.plans.model import INTERMEDIATE_NAMES, STAGING_NAMES, MarketModel
from marketlens.plans.profiling import profile_columns
from marketlens.plans.quality import quality_report
from marketlens.sources.raw import EMPTY_TEXT_MARKER, RawTables, restore_empty_text
from marketlens.sources.storage import folder_has_content, store_table, write_counted

log = logging.getLogger(__name__)

MART_DATABASE = "marketlens_marts"
REPORT_DATABASE = "marketlens_reports"
REPORT_TABLE = "quality_report"

# Build waves: every mart after the marts it reads; marts of one wave are independent.
BUILD_WAVES = (
    ("fact_sales", "dim_order", "dim_payments", "dim_product", "dim_customer", "dim_date", "dim_geolocation"),
    ("fact_seller_month",),
    ("dim_seller",),
)
BUILD_ORDER = tuple(name for wave in BUILD_WAVES for name in wave)
DEFAULT_PARALLELISM = 4


class QualityGateError(RuntimeError):
    """Raised when a check of severity 'error' fails after a build."""


@dataclass
class BuildRun:
    """Outcome of one build: mart row counts and the quality report rows."""

    marts: DataFrame
    report: list = field(default_factory=list)

    @property
    def failed(self) -> list:
        return [r for r in self.report if r["status"] == "fail"]

    @property
    def warned(self) -> list:
        return [r for r in self.report if r["status"] == "warn"]

    def raise_for_status(self) -> None:
        if self.failed:
            names = ", ".join(f"{r['model']}.{r['check_name']}({r['column_name'] or ''})" for r in self.failed)
            raise QualityGateError(f"{len(self.failed)} error checks failed: {names}")


def publish_views(model: MarketModel) -> None:
    """Expose the staged views and intermediate blocks as temporary views by name."""
    for name in STAGING_NAMES + INTERMEDIATE_NAMES:
        model.get(name).createOrReplaceTempView(name)


def store_tables(frames: Mapping[str, DataFrame], database: str, location_root: str | None = None,
                 parallelism: int = DEFAULT_PARALLELISM) -> dict[str, int]:
    """Store independent frames as tables, replacing earlier versions; returns their row counts.

    They are written by concurrent Spark jobs (up to ``parallelism`` at once), so
    the scheduler can fill idle executors with one table's tasks while another's
    stage finishes.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(store_table, df, database, name, location_root) for name, df in frames.items()}
        return {name: future.result() for name, future in futures.items()}


def store_marts(spark: SparkSession, model: MarketModel, database: str = MART_DATABASE,
                location_root: str | None = None, parallelism: int = DEFAULT_PARALLELISM) -> dict[str, int]:
    """Store the nine marts, replacing earlier versions; later marts read earlier stored ones."""
    counts = {}
    for wave in BUILD_WAVES:
        counts |= store_tables({name: model.get(name) for name in wave}, database, location_root, parallelism)
        for name in wave:
            # Dependants now read the stored table instead of re-running its plan.
            model.__dict__[name] = spark.table(f"`{database}`.`{name}`")
    return counts


def run_build(spark: SparkSession, raw: RawTables, database: str = MART_DATABASE,
              location_root: str | None = None, parallelism: int = DEFAULT_PARALLELISM) -> BuildRun:
    """Stage, store the marts, then run the quality suite over the stored marts."""
    model = MarketModel(raw)
    publish_views(model)
    counts = store_marts(spark, model, database, location_root, parallelism)
    marts = spark.createDataFrame([(m, counts[m]) for m in MART_NAMES], "mart string, rows bigint")
    stored = {m: spark.table(f"`{database}`.`{m}`") for m in MART_NAMES}
    # The report is stored beside the marts (57 rows), then read back for the gate.
    store_table(quality_report(MarketModel(raw, stored=stored)), database, REPORT_TABLE, location_root)
    report = spark.table(f"`{database}`.`{REPORT_TABLE}`").collect()
    run = BuildRun(marts, report)
    for r in run.warned:
        log.warning("quality warning: %s %s %s -> %s: %s rows", r["model"], r["check_name"],
                    r["column_name"], r["target"], r["failures"])
    for r in run.failed:
        log.error("quality failure: %s %s %s: %s rows", r["model"], r["check_name"], r["column_name"],
                  r["failures"])
    return run


# CSV options that survive a read back: RFC 4180 quoting (quotes doubled), NULL as
# an empty unquoted field, empty text as "", whitespace kept, zone-less times.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": EMPTY_TEXT_MARKER, "multiLine": "true", "mode": "FAILFAST"}


def export_csv(frames: dict[str, DataFrame], out_dir: str) -> list[tuple[str, int]]:
    """Write each frame to ``out_dir/<name>`` as a CSV folder with a header row.

    Earlier output in those folders is replaced. Returns (name, rows written).
    """
    return [(name, write_counted(df, f"{out_dir.rstrip('/')}/{name}", "csv", **CSV_OPTIONS))
            for name, df in frames.items()]


def read_exported_csv(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read a folder written by :func:`export_csv` back with the mart's schema."""
    return restore_empty_text(spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(folder))


def write_profile_once(spark: SparkSession, raw: RawTables, profile_dir: str) -> DataFrame:
    """Store the column profile in ``profile_dir`` unless that folder already has content.

    An existing empty folder counts as absent; anything else in the folder is
    left as it is. Returns table_name, column_name and whether this run wrote.
    """
    if folder_has_content(spark, profile_dir):
        written = False
    else:
        profile_columns(raw).write.mode("overwrite").parquet(profile_dir)
        written = True
    columns = [(table, column, written) for table in raw for column in raw[table].columns]
    return spark.createDataFrame(columns, "table_name string, column_name string, written boolean")

