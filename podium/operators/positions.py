"""Row positions and generated ids that stay parallel under skew.

`row_number().over(Window.partitionBy(g).orderBy(o))` sends each group to one
task, and a window without `partitionBy` sends the whole table to one task.
When one group can hold a third of all rows, both are a bottleneck.  Here rows
are range-partitioned on (group, order): a large group is split over several
consecutive partitions by the sampled range bounds.  Each row's position is
then its offset inside its partition plus the number of rows of its group in
earlier partitions, read from a small per-(group, partition) count table.

Both the counts and the rows must see the same partitions.  Range bounds come
from sampling, which Spark may redo differently for a second exchange, so the
ranged rows are written once with a reliable `checkpoint()` (in the folder the
session names in `spark.checkpoint.dir`) and both sides read that copy.  A lost
executor then re-reads the checkpoint instead of re-sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import ensure_checkpoint_dir, work_dir
from podium.sources import schemas
from podium.sources.tables import Tables

_ROW = "__row"
_PART = "__part"
_FIRST = "__first"
_COUNT = "__count"
_BEFORE = "__before"


def with_position(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add `name` = 1, 2, ... within each `by` group, in `order`, as type `kind`.

    `order` must be a total order inside a group (end it with a unique key);
    NULL group keys form a group of their own.
    """
    by = list(by)
    group_sort = [F.col(c).asc_nulls_first() for c in by]
    # Row ids carry the range order: partition index in the high bits, the
    # row's place in its sorted partition in the low bits.
    ensure_checkpoint_dir(df.sparkSession)
    # Without a fixed count, adaptive execution may merge adjacent small range
    # partitions; merged partitions stay in range order, and a group larger
    # than the target partition size still spans several of them.
    sort = [*group_sort, *order]
    ranged = df.repartitionByRange(partitions, *sort) if partitions else df.repartitionByRange(*sort)
    ranged = (
        ranged.sortWithinPartitions(*sort)
        .withColumn(_ROW, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_ROW), 33))
        .checkpoint(eager=True)
    )
    keys = [f"__k{i}" for i in range(len(by))]
    per_part = ranged.groupBy(*[F.col(c).alias(k) for c, k in zip(by, keys)], F.col(_PART)).agg(
        F.min(_ROW).alias(_FIRST), F.count(F.lit(1)).alias(_COUNT)
    )
    earlier = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *keys,
        F.col(_PART).alias("__p"),
        F.col(_FIRST),
        F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_BEFORE),
    )
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(by, keys)] + [F.col(_PART) == F.col("__p")]
    # As a written table the offsets have a known size, so Spark broadcasts them
    # when they are small and the rows are not shuffled a second time.
    path = work_dir(df.sparkSession, "offsets")
    offsets.write.parquet(path)
    offsets = df.sparkSession.read.schema(offsets.schema).parquet(path)
    joined = ranged.join(offsets, on=cond, how="inner")
    position = (F.col(_BEFORE) + F.col(_ROW) - F.col(_FIRST) + 1).cast(kind)
    return joined.withColumn(name, position).drop(_ROW, _PART, _FIRST, _BEFORE, "__p", *keys)


def assign_ids(
    df: DataFrame,
    order: Sequence[Column],
    base: Column,
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Dense generated ids: the k-th row in `order` (within `by`) gets base + k.

    `base` is usually the largest existing id as a scalar subquery, so the
    numbering needs no driver round trip and no single-partition sort.
    """
    ranked = with_position(df, by, order, name="__k", kind="bigint")
    return ranked.withColumn(name, (base + F.col("__k")).cast("bigint")).drop("__k")


def max_id(table: DataFrame, key: str) -> Column:
    """Largest value of `key`, 0 for an empty table, as a lazy scalar subquery."""
    return table.select(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()


def last_id(tables: Tables, name: str) -> Column:
    """The last id that a table has given out: the recorded one, also if its row is gone, else the largest it holds."""
    key, recorded, added = schemas.KEYS[name], tables.version.last_ids.get(name), tables.appended(name)
    if recorded is None:
        return max_id(tables[name], key)
    given = F.lit(recorded).cast("bigint")
    return given if added is None else F.greatest(given, max_id(added, key))


def append_rows(
    table: DataFrame,
    rows: DataFrame,
    key: str,
    order: Sequence[Column] | None = None,
    last_id: int | None = None,
) -> DataFrame:
    """`rows` with generated `key` values, ready to be appended to `table`.

    Ids continue after `last_id` when given (a sequence kept elsewhere, so an
    id freed by a delete is never reused), else after the table's largest id,
    in `order` (by default the `seq` column).
    """
    base = F.lit(last_id).cast("bigint") if last_id is not None else max_id(table, key)
    return assign_ids(rows, list(order) if order else [F.col("seq").asc()], base, key)
