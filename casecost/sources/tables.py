"""Typed scans of the source tables.

``scan_table`` reads one table under its declared names and types and refuses
sources that do not fit; ``SourceTables`` hands the reports one consistent set
of DataFrames, whether the input is Parquet, a database or DataFrames made by
the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from casecost.schemas import CATALOGUE_MAX_BYTES, CATALOGUE_MAX_ROWS, CATALOGUES, SCHEMAS
from casecost.sources.workspace import stored_bytes, stored_version


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores one in an unreadable type."""


_INTEGRAL_RANK = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4}


def _widens_to(stored: DataType, declared: DataType) -> bool:
    """True when every stored value reads as the declared type unchanged."""
    if stored == declared:
        return True
    if type(stored) in _INTEGRAL_RANK and type(declared) in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[type(stored)] <= _INTEGRAL_RANK[type(declared)]
    if isinstance(declared, DecimalType):
        if isinstance(stored, DecimalType):
            return (
                stored.scale <= declared.scale
                and stored.precision - stored.scale <= declared.precision - declared.scale
            )
        digits = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}.get(type(stored))
        return digits is not None and digits <= declared.precision - declared.scale
    return False


def conform(df: DataFrame, schema: StructType, name: str = "source") -> DataFrame:
    """Select the declared columns, in declared order and types.

    Column names match case-insensitively. A missing column, or a stored type
    that could lose or null out values on the way to the declared type, raises
    :class:`SchemaMismatch` before any data is read.
    """
    stored = {f.name.lower(): f for f in df.schema.fields}
    cols, problems = [], []
    for field in schema.fields:
        got = stored.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
            continue
        if not _widens_to(got.dataType, field.dataType):
            problems.append(
                f"column {field.name} is {got.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
            continue
        c = F.col(f"`{got.name}`")
        if got.dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*cols)


def scan_table(spark: SparkSession, source: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored under folder ``source`` with its declared schema.

    ``source`` holds one ``<name>.parquet`` (a file or a folder of files) per
    table. Filters and projections applied later reach the Parquet scan.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    df = spark.read.format(fmt).load(f"{source.rstrip('/')}/{name}.{fmt}")
    return conform(df, SCHEMAS[name], name)


class SourceTables:
    """The source tables of one report run.

    Tables are read lazily, once each, and the same DataFrame is reused by
    every report built from this object. ``loader`` maps a table name to a
    DataFrame; see :func:`parquet_tables`, :func:`frames` and
    ``casecost.sources.jdbc``.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame],
                 stored_bytes: Callable[[str], int | None] | None = None, collation: str | None = None):
        self.spark = spark
        self._loader = loader
        self._stored_bytes = stored_bytes
        self._collation = collation
        self._frames: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}
        #: Tables derived once for several reports: ``insured_services``, ``surgical_keys``.
        self.derived: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            df = conform(self._loader(name), SCHEMAS[name], name)
            if self._collation:
                df = with_collation(df, self._collation)
            self._frames[name] = df
        return self._frames[name]

    def is_small(self, name: str) -> bool:
        """Whether a catalogue is within the broadcast bound.

        Stored files are measured from file-system metadata (no job runs);
        other sources are counted once.
        """
        if name not in self._small:
            size = self._stored_bytes(name) if self._stored_bytes else None
            if size is not None:
                self._small[name] = size <= CATALOGUE_MAX_BYTES
            else:
                self._small[name] = self.table(name).count() <= CATALOGUE_MAX_ROWS
        return self._small[name]

    def lookup(self, name: str) -> DataFrame:
        """A catalogue for joining onto a large table.

        Catalogues have a fixed size, so they are broadcast to every task,
        which keeps the large side where it is (no shuffle, no skew on hot
        codes). The size is checked once; past the bound the table is joined
        like any other and the planner decides.
        """
        df = self.table(name)
        if name not in CATALOGUES:
            return df
        return F.broadcast(df) if self.is_small(name) else df


def with_collation(df: DataFrame, collation: str) -> DataFrame:
    """Give every text column a collation, so equality, grouping and maxima
    follow it. ``UNICODE_CI_RTRIM`` ignores case and trailing blanks, the way
    many database collations compare. String filters on collated columns are
    no longer pushed into Parquet scans."""
    return df.withColumns({
        f.name: F.collate(F.col(f.name), collation) for f in df.schema.fields if isinstance(f.dataType, StringType)
    })


_STORED_SCHEMAS: dict[tuple[str, tuple[int, int, int]], StructType] = {}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files, remembering their stored schema.

    Working out a stored schema runs a small job; it is done once per path
    and version of its files (modification time, size, file count). Later
    reads of unchanged files hand the remembered schema to the reader.
    """
    version = stored_version(spark, path)
    key = (path, version) if version else None
    if key and key in _STORED_SCHEMAS:
        return spark.read.schema(_STORED_SCHEMAS[key]).parquet(path)
    df = spark.read.parquet(path)
    if key:
        _STORED_SCHEMAS[key] = df.schema
    return df


def parquet_tables(spark: SparkSession, source: str, collation: str | None = None) -> SourceTables:
    """Source tables stored as ``<source>/<name>.parquet``.

    By default text compares exactly (binary); ``collation`` opts into a
    looser comparison for all text columns (see :func:`with_collation`).
    """
    root = source.rstrip("/")
    return SourceTables(
        spark,
        lambda name: read_parquet(spark, f"{root}/{name}.parquet"),
        lambda name: stored_bytes(spark, f"{root}/{name}.parquet"),
        collation,
    )


def frames(spark: SparkSession, tables: Mapping[str, DataFrame]) -> SourceTables:
    """Source tables given as DataFrames (tests, staged snapshots, streams)."""

    def load(name: str) -> DataFrame:
        if name not in tables:
            raise KeyError(f"table {name!r} was not supplied")
        return tables[name]

    return SourceTables(spark, load)
