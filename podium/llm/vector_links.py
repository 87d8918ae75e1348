"""Link near-duplicate embeddings through an inverted multi-index.

Each half of a vector has its own codebook; the pair of nearest centroids is the
vector's cell in the product grid.  A vector is compared with the residents of
the cells nearest to it, in the order of a multi-sequence traversal (Babenko and
Lempitsky): the next cell is the one with the smallest distance bound
bound(first half)^2 + bound(second half)^2.  A half's bound is how far the vector
would have to move to cross into the other centroid's region, so once the bound
passes the largest distance that the cosine threshold allows, no unseen cell can
hold a partner and the recall is 1.  A lower `recall` stops earlier, where
differences in random directions would cross a border too rarely; a pair is still
found if either of the two vectors comes upon the other.

Every pair is then verified exactly in double precision.  Residents and visitors
of a cell meet in blocks of bounded size, however many vectors share the cell,
and a block returns one row per vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.blocks import local_roots
from podium.llm.components import component_labels
from podium.llm.frames import stored, whole_groups

COSINE = 0.98
RECALL = 0.95
SAMPLE = 16_384
POINTS_PER_CENTROID = 16
BLOCK = 1024
RESIDENTS_PER_CELL = 800


def unit(vector: list | None) -> np.ndarray | None:
    """The vector at length 1 in double precision, or None if it has no direction."""
    if not vector or None in vector:
        return None
    v = np.asarray(vector, np.float64)
    if not np.isfinite(v).all() or not (top := np.abs(v).max()):
        return None
    v = v / top
    return v / math.sqrt(v @ v)


def fit_codebook(points: np.ndarray, size: int, rounds: int = 15) -> np.ndarray:
    """k-means centroids of `points`, the same for the same points."""
    rng = np.random.default_rng(0)
    centroids = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(points, centroids).argmin(1)
        for k in range(len(centroids)):
            if (mine := nearest == k).any():
                centroids[k] = points[mine].mean(0)
    return centroids


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)


def border_distances(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, and its distance to the region of every other."""
    squared = squared_distances(points, centroids)
    home = squared.argmin(1)
    apart = np.sqrt(np.maximum(squared_distances(centroids, centroids), 0))[home]
    gap = squared - squared[np.arange(len(points)), home][:, None]
    return home, np.divide(gap, 2 * apart, out=np.zeros_like(gap), where=apart > 0)


def reach(cosine: float, recall: float, dimensions: int) -> float:
    """The bound at which the traversal stops."""
    largest = math.sqrt(max(0.0, 2 - 2 * cosine))
    return largest if recall >= 1 else largest * min(1.0, math.sqrt(2 * math.log(1 / (1 - recall)) / dimensions))


def nearest_cells(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray], limit: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each vector's own cell, and the cells that its traversal visits up to `limit`."""
    half, width = books[0].shape[1], len(books[1])
    i, first = border_distances(vectors[:, :half], books[0])
    j, second = border_distances(vectors[:, half:], books[1])
    most, cells = limit**2 + 1e-9, []
    for a, b in zip(first**2, second**2):
        rows, columns = np.flatnonzero(a <= most), np.flatnonzero(b <= most)
        rows, columns = rows[np.argsort(a[rows], kind="stable")], columns[np.argsort(b[columns], kind="stable")]
        # In ascending order the visited part of the grid is a staircase: for each row
        # of the first half, the leading columns whose sum stays within the limit.
        wide = np.searchsorted(b[columns], most - a[rows], "right")
        cells.append(np.concatenate([r * width + columns[:n] for r, n in zip(rows, wide)]))
    return i * width + j, cells


def _compare(cosine: float):
    schema = pa.schema([("row", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part", BLOCK):
            part, row = table["part"].to_numpy(), table["row"].to_numpy()
            visits, flat = table["visits"].to_numpy(), table["vector"]
            home, cells = table["home"].to_numpy(), table["cells"]
            edges = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(part)]))
            for start, end in zip(edges[:-1], edges[1:]):
                inside = np.arange(start, end)
                here, there = inside[visits[start:end]], inside[~visits[start:end]]
                if not len(here) or not len(there):
                    continue
                left, right = (np.stack([np.frombuffer(flat[int(k)].as_buffer()) for k in side]) for side in (here, there))
                linked = (left @ right.T >= cosine) & (row[here][:, None] != row[there][None, :])
                if not linked.any():
                    continue
                a, b = local_roots(linked, row[here], row[there])
                hit, met = linked.any(1), linked.any(0)
                # A resident that itself visits the visitor's cell counts the link there, any other here.
                missed, homes = linked[np.ix_(hit, met)], home[here][hit]
                visited = [set(cells[int(k)].as_py()) for k in there[met]]
                for cell in np.unique(homes).tolist():
                    missed[np.ix_(homes == cell, np.array([cell in own for own in visited]))] = False
                yield pa.RecordBatch.from_pydict({
                    "row": np.concatenate([row[here][hit], row[there][met]]),
                    "links": np.concatenate([linked.sum(1)[hit], missed.sum(0)]),
                    "root": np.concatenate([a[hit], b[met]]),
                }, schema)

    return compare


def vector_links(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    cosine: float = COSINE,
    recall: float = RECALL,
    sample: int = SAMPLE,
    block: int = BLOCK,
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors are linked when their labels are equal and not null, their lengths
    are equal and their cosine is at least `cosine`.  A vector that is null, empty
    or zero, or holds a null or non-finite component, links with nothing.
    `component_id` is the smallest vec_id reachable; `kept` marks the row that
    has it.  Repeated rows are vectors of their own, linked with each other.

    The codebooks are fitted on at most `sample` vectors, those with the
    smallest hashed ids; all vectors are indexed and searched.  They grow with the
    table, up to one centroid for every 16 vectors of the sample.  `recall` is the
    share of links to find where partners differ in random directions; 1 finds all.
    """

    @F.arrow_udf("binary")
    def units(column: pa.Array) -> pa.Array:
        out = [unit(v.as_py()) for v in column]
        return pa.array([None if v is None else v.tobytes() for v in out], pa.binary())

    rows = stored(
        vectors.select(
            F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), units(F.col(embedding)).alias("vector"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "vectors",
    )
    usable = rows.where("vector is not null and label is not null").withColumn("bytes", F.octet_length("vector"))
    usual = usable.groupBy("bytes").count().orderBy(F.desc("count"), "bytes").first()
    if usual is None:
        books, limit, width = None, 0.0, 0
    else:
        width = usual["bytes"]
        picked = usable.where(F.col("bytes") == width).orderBy(F.xxhash64("vec_id"), "row").limit(sample).select("vector").collect()
        points = np.stack([np.frombuffer(r["vector"]) for r in picked])
        size = min(max(2, len(points) // POINTS_PER_CENTROID), max(2, math.ceil(math.sqrt(usual["count"] / RESIDENTS_PER_CELL))))
        half = points.shape[1] // 2
        books = (fit_codebook(points[:, :half].copy(), size), fit_codebook(points[:, half:].copy(), size)) if half else None
        limit = reach(cosine, recall, points.shape[1])

    @F.arrow_udf("struct<home:int,cells:array<int>>")
    def place(column: pa.Array) -> pa.Array:
        data = [v.as_py() for v in column]
        # Vectors of unusual length have one cell, shared with those of their own length.
        home, cells = np.zeros(len(data), np.int32), [np.zeros(1, np.int32)] * len(data)
        usual_ones = [k for k, v in enumerate(data) if books and len(v) == width]
        for at in range(0, len(usual_ones), BLOCK):
            some = usual_ones[at:at + BLOCK]
            home[some], visited = nearest_cells(np.stack([np.frombuffer(data[k]) for k in some]), books, limit)
            for k, own in zip(some, visited):
                cells[k] = own
        ends = np.cumsum([0, *map(len, cells)], dtype=np.int32)
        flat = np.concatenate([*cells, np.zeros(0, np.int32)]).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(home), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["home", "cells"])

    indexed = stored(usable.withColumn("p", place("vector")).select("row", "vector", "label", "bytes", "p.*"), "indexed")
    cell = ["label", "bytes", "cell"]
    residents = indexed.select("row", "label", "bytes", F.col("home").alias("cell"))
    visitors = indexed.select("row", "label", "bytes", F.explode("cells").alias("cell"))
    held = residents.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("held"))
    sought = visitors.join(held, cell).groupBy(*cell, "held").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("sought"))
    sizes = stored(sought, "cells")

    def dealt(side: DataFrame, own: str, other: str, visits: bool) -> DataFrame:
        mine = F.pmod(F.hash("row"), F.col(own))
        each = side.join(sizes, cell).withColumn(own, mine).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return each.select("row", F.lit(visits).alias("visits"), F.xxhash64(*cell, "held", "sought").alias("part"))

    met = dealt(residents, "held", "sought", False).unionByName(dealt(visitors, "sought", "held", True))
    whole = met.join(indexed.select("row", "vector", "home", "cells"), "row").withColumn("cells", F.when(~F.col("visits"), F.col("cells")))
    parts = whole.repartition("part").sortWithinPartitions("part")
    found = stored(parts.mapInArrow(_compare(cosine), "row bigint, links bigint, root bigint"), "links")
    degree = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    labels = component_labels(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    named = labels.join(rows.select(F.col("row").alias("node"), "vec_id"), "node")
    ids = named.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    linked = named.join(ids, "root").select(F.col("node").alias("row"), "component_id").join(degree, "row")
    out = rows.select("row", "vec_id").join(linked, "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
