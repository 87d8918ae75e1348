"""Inventory of uploaded files, read with Spark's `binaryFile` source.

Only file metadata is selected, so Spark lists and stats the files without
reading their bytes.  Joining the inventory to the upload log by relative
path finds files that were logged but never stored, or stored but never
logged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.text import upload_path

_FILE_SYSTEM = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def upload_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """One row per stored file under `root`: relative `path`, `size_bytes`, `stored_at`.

    Spark's file source passes over empty files, so these count as not stored.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        relative_path("path", root).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("stored_at"),
    )


def relative_path(path: str, root: str) -> Column:
    """A listed file's path below `root`.

    Spark lists files with their file system (`file:/...`, `hdfs://host/...`)
    even where `root` names none, so both are compared without it.
    """
    prefix = re.sub(_FILE_SYSTEM, "", root).rstrip("/") + "/"
    return F.regexp_replace(F.regexp_replace(path, _FILE_SYSTEM, ""), "^" + _literal(prefix), "")


def _literal(text: str) -> str:
    """`text` escaped for use inside a Java regular expression."""
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in text)


def reconcile_files(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Stored files against the upload log, one row per path on either side.

    `stored` has path (below the upload folder) and size_bytes.  A record of
    the log that was delivered twice, with one seq, is one file.  Status is
    missing (only logged), unlogged (only stored), ok when all sizes logged and
    stored under the path are equal, else size_differs.
    """
    logged = log.select("seq", upload_path("path").alias("path"), F.col("size_bytes").alias("logged_bytes")).groupBy("path").agg(
        F.count_distinct("seq").alias("logged_files"), F.min("logged_bytes").alias("least_logged"), F.max("logged_bytes").alias("most_logged")
    )
    found = stored.groupBy("path").agg(
        F.count(F.lit(1)).alias("stored_files"), F.sum("size_bytes").alias("stored_bytes"),
        F.min("size_bytes").alias("least_stored"), F.max("size_bytes").alias("most_stored"),
    )
    sizes = [F.col(c) for c in ("least_logged", "most_logged", "least_stored", "most_stored")]
    status = (
        F.when(F.col("stored_files").isNull(), "missing").when(F.col("logged_files").isNull(), "unlogged")
        .when(F.least(*sizes) == F.greatest(*sizes), "ok").otherwise("size_differs")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("logged_files", "stored_files", "stored_bytes")]
    return found.join(logged, "path", "full").select("path", status.alias("status"), *counts)
