"""How the sources of a language differ in their use of words.

Every task folds whole documents into stripes: a hash table from each term to the
number of documents that hold it and its count in every source.  A table that has
grown full is spilled, and the spilled stripes are merged by term.  Each merged
stripe then gives the term's share in every source, and so its part of the
divergences, without another look at the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.frames import stored

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
HELD_CELLS = 300_000
SCALE_STEPS = 3  # shares are counted in parts of 1000 ** 3

_MATRIX_CELLS = 1 << 20
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_CELLS = "lang string, term string, source string, n bigint"
_FOUND = "lang string, source string, part string, item string, value bigint"


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_LETTERS).split()


def _stripes(held_cells: int):
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fold (lang, source, text) into stripes; a stripe's cell without source counts documents."""
        held: dict[str, dict[bytes, dict[str | None, int]]] = {}
        size = 0

        def spilled() -> Iterator[pa.RecordBatch]:
            for lang, stripes in held.items():
                sizes = [len(stripe) for stripe in stripes.values()]
                words = pa.array(stripes, pa.binary()).cast(pa.string()).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
                sources = pa.array([s for stripe in stripes.values() for s in stripe], pa.string())
                counts = pa.array([n for stripe in stripes.values() for n in stripe.values()], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(words)), words, sources, counts], ["lang", "term", "source", "n"])
            held.clear()

        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                stripes = held.setdefault(lang, {})
                for term, n in Counter(terms(text.as_py())).items():
                    stripe = stripes.get(term)
                    if stripe is None:
                        stripes[term] = {None: 1, source: n}
                        size += 2
                        continue
                    stripe[None] += 1
                    if source in stripe:
                        stripe[source] += n
                    else:
                        stripe[source] = n
                        size += 1
                if size >= held_cells:
                    yield from spilled()
                    size = 0
        yield from spilled()

    return fold


def shares(counts: np.ndarray, totals: np.ndarray | int, kept: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 5) / (total + 5 * kept)), exactly, also where the product would overflow."""
    rest, whole = counts + SMOOTHING, totals + SMOOTHING * kept
    out = np.zeros(np.broadcast(rest, whole).shape, np.int64)
    for _ in range(SCALE_STEPS):
        rest = rest * 1000
        out = out * 1000 + rest // whole
        rest = rest % whole
    return out + 1


def _compared(lang: str, words: pa.Array, counts: np.ndarray, names: pa.Array, totals: np.ndarray, kept: int, top: int) -> pa.RecordBatch:
    """What some terms of a language add to the divergences of its sources; `counts` is terms by sources."""
    own, common = shares(counts, totals, kept), shares(counts.sum(1), int(totals.sum()), kept)
    n = len(names)
    a, b = np.nonzero(~np.eye(n, dtype=bool))
    apart = np.array([np.abs(own - own[:, k:k + 1]).sum(0) for k in range(n)], np.int64).reshape(n, n)
    more = np.where(counts > 0, own - common[:, None], 0)
    if len(words) > top:
        # Terms behind the first `top` of this batch, ties included, can't be among the first of all.
        more[more < np.partition(more, -top, axis=0)[-top]] = 0
    term, source = np.nonzero(more > 0)
    parts = pa.concat_arrays([pa.repeat("pair", len(a)), pa.repeat("term", len(term))])
    return pa.RecordBatch.from_arrays(
        [
            pa.repeat(lang, len(parts)), names.take(pa.array(np.concatenate([a, source]))), parts,
            pa.concat_arrays([names.take(pa.array(b)), words.take(pa.array(term))]),
            pa.array(np.concatenate([apart[a, b], more[term, source]])),
        ],
        ["lang", "source", "part", "item", "value"],
    )


def _divergences(top: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for lang in pc.unique(batch.column("lang")).to_pylist():
                mine = table.filter(pc.equal(table["lang"], lang)).combine_chunks()
                first = mine.slice(0, 1).to_pylist()[0]
                names = pa.array([s["source"] for s in first["sources"]], pa.string())
                totals = np.array([s["total"] for s in first["sources"]], np.int64)
                rows = max(1, _MATRIX_CELLS // len(names))
                for at in range(0, len(mine), rows):
                    part = mine.slice(at, rows).combine_chunks()
                    cells = pc.list_flatten(part["counts"]).combine_chunks()
                    row = pc.list_parent_indices(part["counts"]).to_numpy()
                    counts = np.zeros((len(part), len(names)), np.int64)
                    counts[row, pc.index_in(cells.field("source"), names).to_numpy()] = cells.field("n").to_numpy()
                    yield _compared(lang, part["term"].combine_chunks(), counts, names, totals, first["kept"], top)

    return compare


def source_divergence(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    least_documents: int = LEAST_DOCUMENTS,
    top: int = TOP_TERMS,
    held_cells: int = HELD_CELLS,
) -> DataFrame:
    """How far each source's use of words is from its language's other sources: lang, source, part, item, value, rank.

    Terms in at least `least_documents` documents of a language count.  Part
    `pair` has a row for each other source of the language, with the sum of the
    differences between both sources' shares of every term; part `term` has the
    `top` terms that the source uses more than its language does.  Shares are
    whole numbers of billionths, so results don't depend on any order.

    A task spills its stripes once they have `held_cells` numbers.
    Null texts, languages and sources are read as empty strings.  Sources
    without terms are compared too.  An empty table gives no rows.
    """
    empty = lambda name: F.coalesce(F.col(name), F.lit(""))
    rows = docs.select(empty(lang).alias("lang"), empty(source).alias("source"), empty(text).alias("text"))
    cells = rows.mapInArrow(_stripes(held_cells), _CELLS)
    # Merged by term alone, so that a term's sources meet without another shuffle.
    merged = cells.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    cell = F.when(F.col("source").isNotNull(), F.struct("source", "n"))
    stripes = merged.groupBy("lang", "term").agg(
        F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("documents"), F.collect_list(cell).alias("counts")
    )
    kept = stored(stripes.where(F.col("documents") >= least_documents).drop("documents"), "stripes")

    totals = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    languages = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    languages = stored(languages.join(sizes, "lang", "left"), "languages")

    found = kept.join(languages, "lang").mapInArrow(_divergences(top), _FOUND)
    found = stored(found, "divergences")
    # Sources of a language without kept terms differ by nothing.
    one = languages.select("lang", F.explode("sources.source").alias("source"), F.col("sources.source").alias("others"))
    none = one.select("lang", "source", F.explode("others").alias("item"), F.lit(0).cast("bigint").alias("value")).where("source != item")
    summed = found.where("part = 'pair'").select("lang", "source", "item", "value").unionByName(none)
    pairs = summed.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = [pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(order))]
    ranked.append(found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return ranked[0].select(columns).unionByName(ranked[1].select(columns))
