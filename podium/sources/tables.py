"""Typed scans and sinks for the marketplace tables.

`Tables` is an immutable bundle of lazy DataFrames, one per table.  Tables are
opened on first use, so a report that touches two tables lists and reads only
those two files; Catalyst then prunes columns and pushes filters into each
Parquet scan.  Change jobs return a new bundle with some tables replaced.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.sources import schemas
from podium.sources.versions import StoreVersion, new_folder, newest_version, publish

# Tables that exist only after the first job that fills them.
CREATED = ("event_request", "profile_photo")


class SchemaMismatch(ValueError):
    """A stored column's type differs from the declared one."""


class Tables:
    """Lazy, immutable bundle of marketplace DataFrames keyed by table name.

    A change either replaces a table (`replace`) or appends rows to it
    (`append`); `changes()` tells a writer which, so appended rows can be
    written on their own instead of rewriting a large table.
    """

    def __init__(
        self,
        opener: Callable[[str], DataFrame],
        frames: Mapping[str, DataFrame] | None = None,
        appended: Mapping[str, DataFrame] | None = None,
        replaced: Iterable[str] = (),
        version: StoreVersion = StoreVersion(),
    ):
        self.version = version
        self._opener = opener
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._appended: dict[str, DataFrame] = dict(appended or {})
        self._replaced: set[str] = set(replaced)

    def stored(self, name: str) -> DataFrame:
        """The table as it was opened, without any change."""
        return self._opener(name)

    def base(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._opener(name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        base = self.base(name)
        extra = self._appended.get(name)
        return base if extra is None else base.unionByName(extra)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle in which the named tables are replaced whole."""
        merged = dict(self._frames)
        merged.update(frames)
        appended = {k: v for k, v in self._appended.items() if k not in frames}
        return Tables(self._opener, merged, appended, self._replaced | set(frames), self.version)

    def append(self, **rows: DataFrame) -> "Tables":
        """A new bundle in which rows are appended to the named tables."""
        appended = dict(self._appended)
        for name, df in rows.items():
            df = typed(df, name)
            appended[name] = appended[name].unionByName(df) if name in appended else df
        return Tables(self._opener, dict(self._frames), appended, self._replaced, self.version)

    def with_appended(self, how: Callable[[DataFrame], DataFrame]) -> "Tables":
        """A new bundle whose appended rows went through `how`, for example to be stored."""
        appended = {name: how(rows) for name, rows in self._appended.items()}
        return Tables(self._opener, dict(self._frames), appended, self._replaced, self.version)

    def with_last_id(self, name: str, last_id: int) -> "Tables":
        """A new bundle in which new rows of `name` get ids above `last_id`, also if rows are gone."""
        version = replace(self.version, last_ids={**self.version.last_ids, name: last_id})
        return Tables(self._opener, dict(self._frames), dict(self._appended), self._replaced, version)

    def appended(self, name: str) -> DataFrame | None:
        return self._appended.get(name)

    def changes(self) -> dict[str, tuple[str, DataFrame]]:
        """Changed tables: ("replace", whole table) or ("append", new rows)."""
        out = {name: ("replace", self[name]) for name in self._replaced}
        out.update({name: ("append", rows) for name, rows in self._appended.items() if name not in self._replaced})
        return out


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


# Text formats keep timestamps to the microsecond, as stored.
_TEXT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _options(fmt: str) -> dict[str, str]:
    return _TEXT_OPTIONS if fmt in ("json", "csv") else {}


def _table_path(location: str, name: str, fmt: str) -> str:
    suffix = {"parquet": ".parquet", "json": ".json", "orc": ".orc"}.get(fmt, "")
    return os.path.join(location, name + suffix)


def _missing_path(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def read_table(
    spark: SparkSession, location: str, name: str, fmt: str = "parquet", strict: bool = False, folders: list[str] | None = None
) -> DataFrame:
    """Read one table with its declared schema, from `folders` if the store's version names some.

    The tables that jobs create (`CREATED`) read as empty with the full schema
    until they exist; any other missing table is an error.  Missing purchase
    detail columns are added as NULL (see `evolve_purchases`).  With
    `strict`, the stored schema is compared with the declared one first and a
    column of another type raises `SchemaMismatch` instead of being cast; a
    text format (JSON, CSV) instead fails on the first value that does not
    parse as its declared type.
    """
    declared = schemas.SCHEMAS[name]
    path = folders or _table_path(location, name, fmt)
    reader = spark.read.format(fmt).options(**_options(fmt))
    try:
        if strict and fmt not in ("parquet", "orc"):
            # Text formats carry no types to compare: parse with the declared
            # schema and fail on the first value that does not fit it.
            df = reader.schema(declared).option("mode", "FAILFAST").load(path)
        elif strict:
            stored = _merged_schema(reader, name, path)
            check_types(name, stored, declared)
            present = [f.name for f in stored.fields]
            df = spark.read.format(fmt).options(**_options(fmt)).schema(
                StructType([f for f in declared.fields if f.name in present])
            ).load(path)
        else:
            df = reader.schema(declared).load(path)
    except AnalysisException as error:
        if name not in CREATED or not _missing_path(error):
            raise
        return empty_table(spark, declared)
    if name == "purchase":
        df = evolve_purchases(df)
    return df.select(*[F.col(f.name) for f in declared.fields])


def _merged_schema(reader: DataFrameReader, name: str, path: str | list[str]) -> StructType:
    """The columns of all files of a table; a column stored with two types is a mismatch."""
    try:
        return reader.option("mergeSchema", "true").load(path).schema
    except (PySparkException, Py4JJavaError) as error:
        # Spark hands this failure of its footer-reading job on as a Java error.
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatch(f"{name}: {error}") from error


def check_types(name: str, stored: StructType, declared: StructType) -> None:
    """Raise when a stored column exists with a type other than declared.

    Columns the store lacks are allowed only for the purchase detail columns,
    which `evolve_purchases` adds.
    """
    by_name = {f.name: f.dataType for f in stored.fields}
    optional = {c for c, _, _ in schemas.PURCHASE_DETAILS} if name == "purchase" else set()
    for field in declared.fields:
        got = by_name.get(field.name)
        if got is None:
            if field.name not in optional:
                raise SchemaMismatch(f"{name}.{field.name} is missing")
        elif got != field.dataType:
            raise SchemaMismatch(f"{name}.{field.name} is stored as {got.simpleString()}, declared {field.dataType.simpleString()}")


def evolve_purchases(df: DataFrame) -> DataFrame:
    """Add whichever purchase detail columns are missing, as typed NULLs.

    Idempotent: columns already present are left untouched.
    """
    missing = {c: F.lit(None).cast(t) for c, t, _ in schemas.PURCHASE_DETAILS if c not in df.columns}
    return df.withColumns(missing) if missing else df


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet", strict: bool = False) -> Tables:
    """Open the marketplace tables of a store: its newest version, or one file or folder per table."""
    version = newest_version(spark, location) if fmt == "parquet" else StoreVersion()
    return Tables(lambda name: read_table(spark, location, name, fmt, strict, version.folders.get(name)), version=version)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists", partition_by: Iterable[str] = ()) -> None:
    """Write a table; never over a path that the same plan is reading."""
    writer = df.write.format(fmt).options(**_options(fmt)).mode(mode)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)


def write_changes(tables: Tables, location: str, fmt: str = "parquet") -> list[str]:
    """Write what a change job changed into the store at `location`.

    Replaced tables are written whole; appended rows are added to the
    table's folder in append mode, leaving its existing files untouched.
    Returns the names written.
    """
    jobs = [
        (df, _table_path(location, name, fmt), fmt, "append" if how == "append" else "errorifexists")
        for name, (how, df) in sorted(tables.changes().items())
    ]
    write_concurrently(jobs)
    return sorted(tables.changes())


# Tables whose ids the jobs give out.
NUMBERED = ("client", "photographer", "sport_event", "event_request", "photo_package", "purchase", "delivered_photo", "portfolio_photo")


def _last_ids(tables: Tables, written: Mapping[str, DataFrame]) -> dict[str, int]:
    """The last id that each table has given out, whether or not its row is still there."""
    found = dict(tables.version.last_ids)
    largest = [
        table.agg(F.max(schemas.KEYS[name]).alias("last")).select(F.lit(name).alias("name"), "last")
        for name in NUMBERED if name in written
        for table in (tables.stored(name), written[name])
    ]
    for row in reduce(DataFrame.unionByName, largest).collect() if largest else []:
        found[row["name"]] = max(found.get(row["name"], 0), row["last"] or 0)
    return found


def publish_tables(
    spark: SparkSession, tables: Tables, location: str, store: str, outcomes: Mapping[str, DataFrame] | None = None, whole: bool = True
) -> Tables:
    """Make `tables`, opened from `location`, the newest version of `store`, and open that version.

    In the same store, appended rows are written alone and unchanged tables not at
    all.  Another store gets every stored table whole, or without `whole` reads
    what is unchanged where it lies; request logs always stay where they are.  `outcomes` are kept in the store under their names, each
    version's rows added to those before.
    """
    store, location = store.rstrip("/"), location.rstrip("/")
    before, changes, folder = newest_version(spark, store), tables.changes(), new_folder(store)
    folders = {name: parts for name, parts in tables.version.folders.items() if store == location}
    rows: dict[str, DataFrame] = {}
    for name in schemas.SCHEMAS:
        held = tables.version.folders.get(name) or [_table_path(location, name, "parquet")]
        how, changed = changes.get(name, (None, None))
        if name not in schemas.REQUEST_LOGS and ((whole and store != location) or how == "replace" or (how and name in CREATED)):
            folders[name], rows[name] = [], tables[name]
        elif name not in CREATED:
            folders[name] = held
            if how:
                rows[name] = changed
    rows |= outcomes or {}
    write_concurrently([(df, f"{folder}/{name}.parquet", "parquet", "errorifexists") for name, df in rows.items()])
    for name in rows:
        folders[name] = [*folders.get(name, []), f"{folder}/{name}.parquet"]
    written = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in rows}
    publish(spark, store, StoreVersion(before.number + 1, folders, _last_ids(tables, written)))
    return load_tables(spark, store)


def write_concurrently(jobs: list[tuple[DataFrame, str, str, str]], threads: int = 4) -> None:
    """Run independent writes as concurrent Spark jobs.

    Each write is its own job; submitting them from several driver threads
    lets the scheduler overlap small jobs instead of idling between them.
    """
    if len(jobs) <= 1:
        for df, path, fmt, mode in jobs:
            write_table(df, path, fmt, mode)
        return
    with ThreadPoolExecutor(max_workers=min(threads, len(jobs))) as pool:
        for future in [pool.submit(write_table, df, path, fmt, mode) for df, path, fmt, mode in jobs]:
            future.result()


def typed(df: DataFrame, name: str) -> DataFrame:
    """Project `df` onto table `name`'s declared columns and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SCHEMAS[name].fields])


def null_of(name: str, column: str) -> Column:
    dtype = next(f.dataType for f in schemas.SCHEMAS[name].fields if f.name == column)
    return F.lit(None).cast(dtype)
