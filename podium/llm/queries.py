"""The corpus operations applied to a folder of tables, one Parquet table each.

Every query takes (spark, folder) and reads whole tables.  Results carry counts
and digests beside the ids, so that two runs can be compared without their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import byte_bpe, chat_windows, decontamination, gated_lm, host_reputation, html_text, near_duplicates, personal_data, quality
from podium.llm import source_divergence, token_counts, turn_repair, vector_links
from podium.llm.frames import open_table
from podium.session import work_dir

URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a network trained on six sevenths of them."""
    docs = open_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    scores = gated_lm.score_documents(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = open_table(spark, folder, "pages").select("page_id", "url", html_text.main_text_column("html").alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def poor_page(html: Column) -> Column:
    """Whether over a fifth of a page's words trail runs of signs, or are single signs."""
    text = F.regexp_replace(html, r"<[^>]*>", " ")
    return F.regexp_count(text, F.lit(r"[%*#$!]{2,}|(?:&amp;){2,}| [|] ")) > 0.2 * F.regexp_count(text, F.lit(r"\S+"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which page urls to allow, by rule or by how poor their host's pages are."""
    pages = open_table(spark, folder, "pages")
    outcomes = pages.select(host_reputation.url_host(F.col("url")).alias("host"), poor_page(F.col("html")).alias("bad"))
    return host_reputation.judge_urls(pages, outcomes, URL_RULES)


def _digests(batches: Iterator[pa.RecordBatch], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Read formatted windows back, one conversation after the other, holding digests only."""
    schema = pa.schema([
        ("conv_id", kind), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])
    now: list | None = None

    def closed() -> pa.RecordBatch:
        conv, turns, said, chars, loss, size = now
        values = [[conv], [turns], [said.hexdigest()], [chars], [loss.hexdigest()], [size]]
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)

    for batch in batches:
        for row in batch.to_pylist():
            if now is None or now[0] != row["conv_id"]:
                if now:
                    yield closed()
                now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text, _, _ in chat_windows.read_turns(row["text"])[row["repeated"]:]:
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
            for span in row["loss"]:
                target = chat_windows.unescaped(row["text"][span["start"]:span["end"]])
                now[3] += len(target)
                now[4].update(target.encode("utf-8", "replace"))
            now[5] += len(row["text"])
    if now:
        yield closed()


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows and digest what can be read back from them."""
    windows = chat_windows.chat_windows(conversations)
    kind = windows.select("conv_id").limit(0).toArrow().schema.field("conv_id").type
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "start")
    return ordered.mapInArrow(
        lambda batches: _digests(batches, kind),
        f"conv_id {windows.schema['conv_id'].dataType.simpleString()}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, addresses, card and phone numbers in every document."""
    docs = open_table(spark, folder, "documents").select("doc_id", personal_data.spans_column("text").alias("found"))
    ruled = F.filter("found", lambda s: s["rule"])
    of_kind = [F.size(_of_kind(F.col("ruled"), kind)).cast("bigint").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return docs.withColumn("ruled", ruled).select(
        "doc_id", *of_kind, F.sha2(_listed(F.col("ruled")), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans")
    )


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents worth keeping, with the probability that each is good."""
    judged = quality.with_quality(open_table(spark, folder, "documents"), open_table(spark, folder, "labels"))
    return judged.where(F.col("p_good") >= quality.KEEP).select("doc_id", "source", "lang", "p_good")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    return decontamination.find_leaks(open_table(spark, folder, "documents"), open_table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with a public byte-level vocabulary and decoded again."""
    ranks = byte_bpe.read_ranks(spark)
    docs = open_table(spark, folder, "documents")
    both = docs.select("doc_id", byte_bpe.round_trip_column("text", ranks).alias("t")).select("doc_id", "t.*")
    return both.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near-duplicates and its number of links."""
    return near_duplicates.near_duplicates(open_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's near-duplicates among those with its label."""
    return vector_links.vector_links(open_table(spark, folder, "embeddings"))


def document_token_counts(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """Token counts of every document; counts in the lasting folder `cache` are used again (default: a new folder)."""
    tokenizer = token_counts.read_tokenizer(spark)
    return token_counts.count_tokens(open_table(spark, folder, "documents"), tokenizer, cache or work_dir(spark, "token_counts"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their use of words."""
    return source_divergence.source_divergence(open_table(spark, folder, "documents"))


def _repaired_digests(batches: Iterator[pa.RecordBatch], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Digest repaired turns, one conversation after the other, holding no text back."""
    now, digest = [], None
    closed = lambda: pa.RecordBatch.from_arrays([pa.array(now, kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])
    for batch in batches:
        for conv, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text"))):
            if now != [conv]:
                if now:
                    yield closed()
                now, digest = [conv], hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode("utf-8", "replace"))
    if now:
        yield closed()


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, its cheapest edits, and a digest of its repaired turns."""
    turns, audits = turn_repair.repair(conversations)
    kind = turns.select("conv_id").limit(0).toArrow().schema.field("conv_id").type
    # A digest needs its conversation in order; the rows only pass through.
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position", "step")
    digests = ordered.mapInArrow(
        lambda batches: _repaired_digests(batches, kind), f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    ).withColumnRenamed("conv_id", "repaired")
    joined = audits.join(digests, audits["conv_id"].eqNullSafe(digests["repaired"]), "left").drop("repaired")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
