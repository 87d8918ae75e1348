"""Small DataFrame helpers that the operations share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from podium.session import work_dir

_SLICE_ROWS = 256


def open_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` in `folder`.

    Also tells the session's Python workers where this process found the
    package, so a local session needs no setting for it.
    """
    root, known = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    if root not in known.get("PYTHONPATH", "").split(os.pathsep):
        known["PYTHONPATH"] = os.pathsep.join(filter(None, [known.get("PYTHONPATH"), root]))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet into the session's shared folder and read it.

    Later steps read the stored rows, so a lost executor costs a re-read and
    not the work behind them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_slices(texts: pa.Array, work: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """`work` on a few texts at a time, so that what it holds follows the slice and not the batch.

    Python workers live on between tasks and stages, so memory that earlier
    work has freed is first given back to the system.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return pa.concat_arrays([work(texts.slice(at, _SLICE_ROWS)) for at in range(0, max(1, len(texts)), _SLICE_ROWS)])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 4096) -> Iterator[pa.Table]:
    """Cut sorted batches into tables that never split a group of equal `key`.

    A table has at least `rows` rows unless it is the last, so many small
    groups share the cost of one call.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key]
        last = keys[-1]
        first_of_last = pc.index(keys, last).as_py()
        if first_of_last:
            yield table.slice(0, first_of_last)
        held = table.slice(first_of_last).to_batches()
        count = table.num_rows - first_of_last
    if held:
        yield pa.Table.from_batches(held)
