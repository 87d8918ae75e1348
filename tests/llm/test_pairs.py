"""Near-duplicates, vector links and components against brute force."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from podium.llm import components, near_duplicates, vector_links


def groups(nodes, links):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    r = random.Random(1)
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    links += [(r.randrange(300, 400), r.randrange(300, 400)) for _ in range(60)]
    found = {x.node: x.root for x in components.component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == {n: g for n, g in groups(linked, links).items()}


@pytest.mark.parametrize("small_bucket,block", [(200, 512), (2, 4)])
def test_near_duplicates_match_brute_force(spark, near_texts, small_bucket, block):
    """Also with buckets so small that every large one is split and compared in many blocks."""
    rows = [(k, t, "clash") for k, t in enumerate(near_texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string")
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs, small_bucket=small_bucket, block=block).collect()}
    sets = [set(near_duplicates.shingle_set(t).tolist()) for t in near_texts]
    links = [(i, j) for j in range(len(sets)) for i in range(j) if sets[i] and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8]
    degree = defaultdict(int)
    for i, j in links:
        degree[i] += 1
        degree[j] += 1
    assert found == {n: (g, degree[n]) for n, g in groups(range(len(sets)), links).items()}


def test_one_of_each_class_stays(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(5, text, 1), (2, text, 2), (9, "else " * 9, 3), (9, "else " * 9, 3), (None, None, 4)], "doc_id long, text string, size long")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r["size"]) for r in kept.collect()) == [(0, 4), (2, 2), (9, 3)]


@pytest.mark.parametrize("block", [1024, 8])
def test_vector_links_match_brute_force(spark, block):
    """With every cell visited that can hold a partner."""
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    vectors = [list(map(float, centres[k % 30] + rng.standard_normal(16) * 0.12)) for k in range(300)]
    odd = [None, [0.0] * 16, [math.nan] * 16, [None] * 16, [math.inf, *[1.0] * 15], [], [1.0, 2.0], [2.0, 4.0], vectors[0]]
    rows = [(k, v, None if k % 50 == 49 else k % 2) for k, v in enumerate(vectors + odd)]
    found = {r.vec_id: r for r in vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=block, recall=1.0).collect()}
    units = {k: (vector_links.unit(v), label) for k, v, label in rows}
    same = lambda a, b: a[0] is not None and b[0] is not None and len(a[0]) == len(b[0]) and None is not a[1] == b[1]
    links = [(i, j) for j in units for i in range(j) if same(units[i], units[j]) and units[i][0] @ units[j][0] >= 0.98]
    assert len(links) > 300
    expected = groups(units, links)
    for k in units:
        assert (found[k].n_links, found[k].component_id, found[k].kept) == (sum(k in pair for pair in links), expected[k], expected[k] == k)


@pytest.mark.parametrize("recall,found", [(0.95, 0.95), (0.3, 0.3)])
def test_share_of_links_found_in_many_cells(spark, monkeypatch, recall, found):
    """Also a link that only one of its two vectors comes upon counts for both."""
    monkeypatch.setattr(vector_links, "RESIDENTS_PER_CELL", 4)
    rng = np.random.default_rng(6)
    first = rng.standard_normal((1500, 24))
    second = first + rng.standard_normal(first.shape) * 0.15
    rows = [(k, list(map(float, v)), 0) for k, v in enumerate(np.concatenate([first, second]))]
    result = vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), recall=recall).collect()
    units = np.stack([vector_links.unit(v) for _, v, _ in rows])
    degree = (units @ units.T >= 0.98).sum(1) - 1
    assert degree.sum() > 2000
    assert found <= sum(r.n_links for r in result) / degree.sum() <= 1
    assert all(r.n_links <= degree[r.vec_id] for r in result)
    components = {r.component_id for r in result if r.component_id != r.vec_id}
    assert {r.vec_id for r in result if r.n_links} == {r.vec_id for r in result if r.component_id != r.vec_id} | components


def test_empty_tables(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert vector_links.vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
