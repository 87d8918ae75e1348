"""The whole preparation of a small document table."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    r = random.Random(2)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(5))
    prose = lambda n: " ".join(word() for _ in range(n)) + "."
    junk = lambda: " ".join("#$%!" for _ in range(60))
    item = prose(40)
    docs = [(k, prose(60) if k % 2 else junk(), "en", f"src{k % 3}", 0) for k in range(80)]
    labels = [(k, k % 2, 0) for k in range(80)]
    docs += [(100, docs[1][1], "en", "src1", 0), (101, f"{prose(20)} {item}", "en", "src1", 0), (102, f"{prose(60)} made.up@example.org", "en", "src0", 0)]
    docs += [(103, None, None, None, None), (104, "", "en", "src1", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {x.doc_id: x for x in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    good = set(range(1, 80, 2))
    assert good | {102} <= set(rows) <= good | {102, 103, 104}
    assert all(x.whole and x.n_tokens == len(x.ids) for x in rows.values())
