"""Reading the raw marketplace tables.

Raw tables are read with their declared schemas, never inferred. A folder of
Parquet tables (``<root>/<table>.parquet``, a file or a folder of parts) and a
catalog database of stored raw tables are both supported.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.sources.schemas import RAW_TABLES, raw_schema


# Tables whose free text may hold quoted line breaks; only these are read as
# multi-line CSV, since a multi-line file cannot be split across tasks.
MULTILINE_CSV_TABLES = ("shop_order_reviews",)

# On read, a quoted empty CSV field comes back as this marker (an unquoted empty
# field is NULL), and the marker is then turned back into empty text.
EMPTY_TEXT_MARKER = "\u0000"

# Holds the text of a CSV record that does not fit the schema, such as one with letters in a number.
MALFORMED = "malformed_record"


def restore_empty_text(df: DataFrame) -> DataFrame:
    """Turn the empty-text marker of a CSV read back into empty strings."""
    return df.select(*[
        F.when(F.col(f.name) == EMPTY_TEXT_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def raw_table_path(root: str, table: str, fmt: str = "parquet") -> str:
    """Location of one raw table (a file or a folder of parts) under ``root``."""
    return f"{root.rstrip('/')}/{table}.{fmt}"


def read_raw_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet",
                   malformed: bool = False) -> DataFrame:
    """Read one raw table with its declared schema, from Parquet or from CSV with a header.

    CSV follows RFC 4180 quoting (doubled quotes inside quoted fields); an empty
    unquoted field is NULL and a quoted empty field is empty text. Numbers are
    parsed by the schema, so zip prefixes lose leading zeros as declared. A header
    whose names or order differ from the schema is an error. Values that do not fit
    are NULL; ``malformed`` adds a column with the text of such records.
    """
    schema = raw_schema(table)
    reader = spark.read.schema(schema.add(MALFORMED, "string") if malformed else schema)
    if fmt == "parquet":
        return reader.parquet(raw_table_path(root, table))
    if fmt == "csv":
        return restore_empty_text(reader.options(
            header="true", enforceSchema="false", quote='"', escape='"', mode="PERMISSIVE", encoding="UTF-8",
            columnNameOfCorruptRecord=MALFORMED, emptyValue=EMPTY_TEXT_MARKER, multiLine=str(table in MULTILINE_CSV_TABLES).lower(),
        ).csv(raw_table_path(root, table, "csv")))
    raise ValueError(f"unsupported raw format: {fmt}")


class RawTables(Mapping[str, DataFrame]):
    """The nine raw tables, read lazily on first use and then reused as plans.

    ``RawTables.from_folder(spark, root)`` reads Parquet tables by file name;
    ``RawTables.from_catalog(spark, database)`` reads stored raw tables;
    ``RawTables(frames)`` wraps DataFrames a caller already has (for example in
    tests). Only plans are held, never data.
    """

    def __init__(self, frames: Mapping[str, DataFrame] | None = None, loader=None):
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._loader = loader

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> RawTables:
        return cls(loader=lambda name: read_raw_table(spark, root, name))

    @classmethod
    def from_csv_folder(cls, spark: SparkSession, root: str) -> RawTables:
        """Raw tables as ``<root>/<table>.csv`` files or folders; other files are ignored."""
        return cls(loader=lambda name: read_raw_table(spark, root, name, "csv"))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> RawTables:
        return cls(loader=lambda name: spark.table(f"{database}.{name}"))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None or name not in RAW_TABLES:
                raise KeyError(name)
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)
