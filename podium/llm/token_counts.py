"""Token counts of whole texts, remembered by digest.

A text's count never changes while the tokenizer stays the same.  So counts are
kept in a folder, under a digest of the tokenizer and one of each normalised text.
A run joins its texts' digests with that folder, encodes each distinct text that
is missing there once, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from importlib.metadata import version

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.frames import stored

TOKENIZER = "word_bpe_49k.json"
LIMIT = 2048

# Split patterns of which no match holds white space, so that a text's count is the sum of its words' counts.
_WORD_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)

# Runs of white space other than one space.
_OTHER_BLANKS = r"[\t-\r][\x20\t-\r]*|\x20[\x20\t-\r]+"

_BATCH_CHARS = 1 << 20
_REMEMBERED = 400_000
_SHORT = 64
_CACHE = "digest binary, n_tokens bigint"


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's file, read once; it has a fixed, small size and travels with the tasks."""

    data: bytes
    library: str  # tokenizers (.json) or sentencepiece (.model)

    @property
    def digest(self) -> str:
        """Names this tokenizer: its file, and the library's version, which may change its results."""
        return hashlib.sha256(f"{self.library} {version(self.library)} ".encode() + self.data).hexdigest()

    @property
    def merges_blanks(self) -> bool:
        """Whether the tokenizer itself reads any run of white space as one space."""
        if self.library != "tokenizers":
            return False
        described = json.loads(self.data)
        steps = described.get("normalizer") or {}
        steps = steps.get("normalizers", [steps])
        special = any(t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]] for t in described["added_tokens"])
        merge = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        before = steps[:steps.index(merge)] if merge in steps else steps
        return merge in steps and not special and all(s["type"] in ("NFC", "NFKC", "Lowercase") for s in before)

    @property
    def counts_words(self) -> bool:
        """Whether a text's count is the sum of the counts of its words."""
        first = json.loads(self.data).get("pre_tokenizer") if self.merges_blanks else None
        first = first and first.get("pretokenizers", [first])[0]
        return bool(first) and (
            first["type"] == "WhitespaceSplit"
            or (first["type"], first.get("behavior"), first.get("invert")) == ("Split", "Removed", True)
            and first["pattern"].get("Regex") in _WORD_PATTERNS
        )

    def counter(self) -> Callable[[list[str]], list[int]]:
        """Counts the tokens of each text: no begin, end or added special tokens, nothing cut off."""
        if self.library == "sentencepiece":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=self.data)
            return lambda texts: list(map(len, model.encode(texts, num_threads=1)))
        # The tasks already use every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tokenizers

        model = tokenizers.Tokenizer.from_str(self.data.decode())
        model.no_truncation()
        model.no_padding()
        if self.counts_words:
            return _by_words(model)
        return lambda texts: [len(e.ids) for e in model.encode_batch_fast(texts, add_special_tokens=False)]


def read_tokenizer(spark: SparkSession, path: str | None = None) -> TokenizerFile:
    """The tokenizer at `path` (default: `TOKENIZER` in TOKENIZER_DIR)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    if "://" in path:
        data = bytes(spark.read.format("binaryFile").load(path).first()["content"])
    else:
        with open(path, "rb") as file:
            data = file.read()
    return TokenizerFile(data, "sentencepiece" if path.endswith(".model") else "tokenizers")


def normalised(text: str, tokenizer: TokenizerFile) -> Column:
    """`text` in a form that has the same count; a null text is empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return F.regexp_replace(whole, _OTHER_BLANKS, " ") if tokenizer.merges_blanks else whole


def known_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(digest, n_tokens) stored in `folder`, one row per text; empty if there is no folder yet."""
    try:
        rows = spark.read.schema(_CACHE).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _CACHE)
    # Two runs at the same time may both have added a text.
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _by_words(model) -> Callable[[list[str]], list[int]]:
    """Counts texts as the sum of their words; each distinct word is encoded once and remembered."""
    known: dict[str, int] = {}

    def counts(texts: list[str]) -> list[int]:
        if len(known) >= _REMEMBERED:
            known.clear()
        split = [text.split(" ") for text in texts]
        new = list({word for words in split for word in words if word not in known})
        places = model.encode(new, is_pretokenized=True, add_special_tokens=False).word_ids
        known.update(zip(new, np.bincount(np.array(places, np.int64), minlength=len(new)).tolist()))
        out = [sum(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > _SHORT:
                del known[word]
        return out

    return counts


@lru_cache(1)
def _counter(tokenizer: TokenizerFile) -> Callable[[list[str]], list[int]]:
    """One tokenizer in each worker process, kept over its tasks."""
    return tokenizer.counter()


def _encoder(tokenizer) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer.value)
        for batch in batches:
            counts: list[int] = []
            held: list[str] = []
            size = 0
            for text in batch.column("content"):
                held.append(text.as_py())
                size += len(held[-1])
                if size >= _BATCH_CHARS:
                    counts += count(held)
                    held, size = [], 0
            counts += count(held)
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return encode


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache: str,
    doc_id: str = "doc_id",
    text: str = "text",
    limit: int = LIMIT,
) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than `limit`).

    `cache` is a lasting folder that every process can reach; runs with any
    tokenizer may share it.  Null and empty texts have no bytes and no tokens;
    repeated rows are each returned.  A run that breaks off leaves at most
    right counts behind, which the next one uses.
    """
    spark = docs.sparkSession
    folder = f"{cache.rstrip('/')}/tokenizer={tokenizer.digest}"
    content = normalised(text, tokenizer)
    keyed = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        content.alias("content"),
    )
    missing = stored(keyed.select("digest").distinct().join(known_counts(spark, folder), "digest", "left_anti"), "missing_counts")
    # Copies of a text meet before the shuffle.  With few missing texts Spark
    # filters by them first and so moves no others.
    texts = keyed.groupBy("digest").agg(F.any_value("content").alias("content")).join(missing, "digest", "left_semi")
    shared = spark.sparkContext.broadcast(tokenizer)
    texts.mapInArrow(_encoder(shared), _CACHE).write.mode("append").parquet(folder)
    counted = keyed.drop("content").join(known_counts(spark, folder), "digest")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
