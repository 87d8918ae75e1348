"""Versions of a store: many tables that change at once, for every reader.

A new version's tables are written into a folder of their own.  Then one small
file in the store's `published` folder names, for each table, the folders that hold
its rows, and the last id that the table gave out.  Readers follow the newest such
file.  So a version that broke off half-way is never read, and tables or rows that
stay as they are are not written again.  One writer at a time may publish.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_PUBLISHED = "published"
_SCHEMA = "version bigint, folders map<string,array<string>>, last_ids map<string,bigint>"


@dataclass(frozen=True)
class StoreVersion:
    """Where a version's tables lie, and the last id each has given out."""

    number: int = 0
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    last_ids: Mapping[str, int] = field(default_factory=dict)


def _within(store: str, folder: str) -> str:
    return folder if folder.startswith("/") or "://" in folder else f"{store}/{folder}"


def newest_version(spark: SparkSession, store: str) -> StoreVersion:
    """The version readers of `store` should see; number 0 without folders for a plain folder of tables."""
    store = store.rstrip("/")
    try:
        found = spark.read.schema(_SCHEMA).json(f"{store}/{_PUBLISHED}").orderBy("version", ascending=False).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return StoreVersion()
    if found is None:
        return StoreVersion()
    folders = {name: [_within(store, f) for f in parts] for name, parts in found.folders.items()}
    return StoreVersion(found.version, folders, found.last_ids or {})


def new_folder(store: str) -> str:
    """A folder for the tables of a version that is about to be written."""
    return f"{store.rstrip('/')}/versions/{uuid.uuid4().hex}"


def publish(spark: SparkSession, store: str, version: StoreVersion) -> None:
    """Let readers see `version`, whose tables are all written."""
    store = store.rstrip("/")
    if (newest := newest_version(spark, store).number) >= version.number:
        raise RuntimeError(f"version {newest} of {store} was published meanwhile")
    folders = {name: [f.removeprefix(f"{store}/") for f in parts] for name, parts in version.folders.items()}
    row: DataFrame = spark.createDataFrame([(version.number, folders, dict(version.last_ids))], _SCHEMA)
    row.coalesce(1).write.mode("append").json(f"{store}/{_PUBLISHED}")
