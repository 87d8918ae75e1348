"""Join documents on the Jaccard similarity of their word shingles.

Candidates come from a chosen-path join (Christiani and Pagh).  A run splits all
texts on one sampled shingle; a bucket that is still large is split again, on
several freshly sampled shingles, until it is small or stays as large as it was
because its texts really are alike.  Texts with similarity s fall together in a
run with about probability s, so `runs` runs find a pair at the threshold with
probability 1 - (1 - threshold) ^ runs or a little less, and closer pairs more
surely.  Buckets are then compared exactly, shingle set against shingle set.

Shape of the work: texts with equal shingle sets are folded into one before
anything else; a bucket of any size is compared in pairs of blocks, each a task
input of bounded size; a pair that meets in several buckets is counted only in
the first; and a block returns one row per text, never one per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.blocks import common_counts, local_roots
from podium.llm.components import component_labels
from podium.llm.frames import stored, whole_groups
from podium.llm.words import SHINGLE_WORDS, _constants, shingles, word_hashes

SIMILARITY = 0.8
RUNS = 6
LEVELS = 4
SPLITS = 3
SMALL_BUCKET = 200
BLOCK = 512

_SAMPLES = RUNS + RUNS * (LEVELS - 1) * SPLITS
_STEP = 1 << 14


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingles(word_hashes(text)))


def sampled_shingles(own: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each random order of all shingles, the text's first one (32 bits of it)."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for at in range(0, len(own), _STEP):
        part = own[at:at + _STEP]
        for k, factor in enumerate(factors):
            least[k] = min(least[k], (part * factor).min())
    return (least >> np.uint64(32)).astype("<u4")


def _sketch(texts: pa.Array) -> pa.Array:
    factors = _constants(_SAMPLES, 3)
    prints, samples = [], []
    for text in texts:
        own = shingle_set(text.as_py())
        prints.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
        samples.append(sampled_shingles(own, factors).tobytes() if len(own) else None)
    return pa.StructArray.from_arrays([pa.array(prints, pa.binary()), pa.array(samples, pa.binary())], ["fingerprint", "samples"])


def _shingle_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([shingle_set(t.as_py()).tobytes() for t in texts], pa.binary())


def _split(rows: DataFrame, level: int) -> DataFrame:
    """Every row once per shingle sampled at this level, in the bucket that shares it."""
    if level:
        first = F.lit(RUNS + (level - 1) * SPLITS) + F.col("run") * ((LEVELS - 1) * SPLITS)
        rows = rows.withColumn("pick", F.explode(F.array(*[first + k for k in range(SPLITS)])))
    else:
        rows = rows.withColumn("run", F.explode(F.array(*[F.lit(r) for r in range(RUNS)]))).withColumn("pick", F.col("run"))
    shingle = F.substring("samples", F.col("pick") * 4 + 1, F.lit(4))
    return rows.withColumn("bucket", F.xxhash64("bucket", "pick", shingle)).drop("pick")


def _buckets(texts: DataFrame, small: int) -> DataFrame:
    """(fingerprint, bucket, size): the final buckets that hold several texts."""
    rows = texts.select("fingerprint", "samples", F.lit(0).cast("bigint").alias("bucket"), F.lit(None).cast("bigint").alias("size"))
    final = []
    for level in range(LEVELS):
        split = _split(rows.drop("before").withColumnRenamed("size", "before"), level)
        sizes = split.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        split = stored(split.join(sizes, "bucket"), "buckets")
        done = F.col("size") <= small
        if level:
            done = done | (F.col("size") * 2 > F.col("before"))
        if level == LEVELS - 1:
            done = F.lit(True)
        final.append(split.where(done).select("fingerprint", "bucket", "size"))
        rows = split.where(~done)
        if rows.isEmpty():
            break
    out = final[0]
    for more in final[1:]:
        out = out.unionByName(more)
    return out.distinct()


def _compare(similarity: float):
    """Compares blocks: rows (fingerprint, links, root) for each text with a link."""
    schema = pa.schema([("fingerprint", pa.binary()), ("links", pa.int64()), ("root", pa.binary())])

    def pairs(group: pa.Table) -> dict | None:
        rows: dict[bytes, int] = {}
        prints = group["fingerprint"].to_pylist()
        for k, p in enumerate(prints):
            rows.setdefault(p, k)  # a row that the input repeats is the same text
        if len(rows) < 2:
            return None
        order = sorted(rows)
        side, sets, own = group["side"].to_pylist(), group["shingles"], group["buckets"]
        copies, bucket = group["copies"].to_pylist(), group["bucket"][0].as_py()
        a = [k for k, p in enumerate(order) if side[rows[p]] != 1]
        b = [k for k, p in enumerate(order) if side[rows[p]] != 0]
        if not a or not b:
            return None
        values = [np.frombuffer(sets[rows[p]].as_buffer(), np.uint64) for p in order]
        sizes = np.array([len(v) for v in values], np.float64)
        shared = common_counts([values[k] for k in a], [values[k] for k in b]).astype(np.float64)
        linked = shared / (sizes[a][:, None] + sizes[b][None, :] - shared) >= similarity
        linked &= np.array(a)[:, None] != np.array(b)[None, :]
        if not linked.any():
            return None
        earlier = [np.array([x for x in own[rows[p]].as_py() if x < bucket], np.int64) for p in order]
        linked &= common_counts([earlier[k] for k in a], [earlier[k] for k in b]) == 0
        weight = np.array([copies[rows[p]] for p in order], np.int64)
        links = np.zeros(len(order), np.int64)
        links[a] += linked @ weight[b]
        if side[rows[order[a[0]]]] == 0:
            links[b] += linked.T @ weight[a]
        root = np.arange(len(order))
        left, right = local_roots(linked, np.array(a), np.array(b))
        np.minimum.at(root, a, left)
        np.minimum.at(root, b, right)
        hit = np.flatnonzero(links)
        return {"fingerprint": [order[k] for k in hit], "links": links[hit], "root": [order[root[k]] for k in hit]}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part", BLOCK):
            part = table["part"].to_numpy()
            edges = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(part)]))
            for start, end in zip(edges[:-1], edges[1:]):
                if end - start > 1 and (found := pairs(table.slice(start, end - start))):
                    yield pa.RecordBatch.from_pydict(found, schema)

    return compare


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: float = SIMILARITY,
    small_bucket: int = SMALL_BUCKET,
    block: int = BLOCK,
) -> DataFrame:
    """One row per document: doc_id, class_id, n_links.

    Two documents are linked when the Jaccard similarity of their sets of
    five-word shingles (lower case, white-space words) is at least `similarity`.
    `n_links` counts the other documents linked directly, exact copies
    included; `class_id` is the smallest doc_id reachable over links.  A text
    of one to four words is a single shingle; a null text or one without
    words links with nothing.  Repeated rows count as copies of each other.
    """
    sketch = F.arrow_udf(_sketch, "struct<fingerprint:binary,samples:binary>")
    shingle_bytes = F.arrow_udf(_shingle_bytes, "binary")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    sketched = stored(rows.select("doc_id", "row", sketch("text").alias("s")).select("doc_id", "row", "s.*"), "sketches")
    texts = stored(
        sketched.where("fingerprint is not null").groupBy("fingerprint").agg(
            F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first"), F.first("samples").alias("samples")
        ),
        "texts",
    )
    buckets = _buckets(texts.select("fingerprint", "samples"), small_bucket)
    members = buckets.groupBy("fingerprint").agg(
        F.sort_array(F.collect_set("bucket")).alias("buckets"),
        F.collect_set(F.struct("bucket", F.ceil(F.col("size") / block).cast("int").alias("blocks"))).alias("where"),
    )
    members = stored(members.join(texts.drop("samples", "first"), "fingerprint"), "members")
    whole = rows.select("row", "text").join(members, "row").select(
        "fingerprint", "copies", "buckets", "where", shingle_bytes("text").alias("shingles")
    )
    own = F.pmod(F.hash("fingerprint", "bucket"), F.col("blocks"))
    parts = (
        whole.select("fingerprint", "copies", "buckets", "shingles", F.explode("where").alias("w"))
        .select("fingerprint", "copies", "buckets", "shingles", "w.*")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "fingerprint", "copies", "buckets", "shingles", "bucket",
            F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("part"),
            F.when(F.col("own") < F.col("other"), 0).when(F.col("own") > F.col("other"), 1).otherwise(2).alias("side"),
        )
    )
    found = stored(
        parts.repartition("part").sortWithinPartitions("part").mapInArrow(_compare(similarity), "fingerprint binary, links bigint, root binary"),
        "links",
    )
    degree = found.groupBy("fingerprint").agg(F.sum("links").alias("links"))
    labels = component_labels(found.select(F.col("fingerprint").alias("a"), F.col("root").alias("b")))
    labelled = labels.join(texts.select(F.col("fingerprint").alias("node"), "first"), "node")
    classes = labelled.groupBy("root").agg(F.min("first").alias("class_id"))
    linked = labelled.join(classes, "root").select(F.col("node").alias("fingerprint"), "class_id").join(degree, "fingerprint")
    by_text = texts.join(linked, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("class_id", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return sketched.select("doc_id", "fingerprint").join(by_text, "fingerprint", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id, with its own columns.

    Of repeated rows one stays.  A document without an id always stays.
    """
    classes = stored(near_duplicates(docs, doc_id, text, **options), "classes")
    later = classes.where("doc_id <> class_id").select(F.col("doc_id").alias(doc_id)).distinct()
    kept = docs.join(stored(later, "later"), doc_id, "left_anti").select(*docs.columns)
    again = classes.where("doc_id = class_id").groupBy(F.col("doc_id").alias(doc_id)).count().where("count > 1").select(doc_id)
    again = stored(again, "again")
    if again.isEmpty():
        return kept
    one = kept.join(again, doc_id, "left_semi").dropDuplicates([doc_id])
    return kept.join(again, doc_id, "left_anti").unionByName(one).select(*docs.columns)
