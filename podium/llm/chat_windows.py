"""Format conversations as training windows of bounded size.

Running totals of turn tokens cut a conversation into windows of whole turns.
Each window opens with the conversation's first system turn and the last turns
before it, within a limit.  The loss mask covers assistant texts, each in the one
window where it is new; repeated turns are never targets.

The totals are formed over ranges of turns, so a conversation of any length is
split over tasks, and a window is the largest thing that a task holds.

A turn is written as `### role`, a line break, its text, `</turn>` and a line break.
Inside roles and texts a backslash stands before every `#`, `<` and backslash (in
roles also before line breaks), so neither mark can appear there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.frames import stored

BUDGET = 2048
HISTORY = 256
TARGET = "assistant"
OPEN, CLOSE = "### ", "</turn>\n"
WINDOW = "conv_id {id}, start bigint, text string, tokens bigint, repeated int, loss array<struct<start:int,end:int>>"

_TURN = re.compile(r"### ((?:[^\\\n]|\\.)*)\n((?:[^\\<]|\\.)*)</turn>\n", re.S)
_ESCAPE = re.compile(r"\\(.)", re.S)


def unescaped(text: str) -> str:
    return _ESCAPE.sub(r"\1", text)


def read_turns(window: str) -> list[tuple[str, str, int, int]]:
    """The turns of a formatted window: role, text, and where the escaped text stands."""
    return [(unescaped(m[1]), unescaped(m[2]), m.start(2), m.end(2)) for m in _TURN.finditer(window)]


def _escaped(text: Column, also: str = "") -> Column:
    return F.regexp_replace(text, rf"([\\#<{also}])", r"\\$1")


def turn_tokens(text: Column) -> Column:
    """A turn's size: its words and signs, and two for its marks."""
    return (F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) + 2).cast("bigint")


def with_running_total(turns: DataFrame) -> DataFrame:
    """Add `start`, the tokens of the conversation before each turn.

    Turns are dealt out by ranges of (conversation, order), so each range sums its
    own part and a small table of range totals supplies what came before.
    """
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("body")]
    ranged = stored(
        turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turns"
    ).withColumn("range", F.shiftright("place", 33))
    inside = Window.partitionBy("conv_id", "range").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("conv_id", "range").agg(F.sum("tokens").alias("sum"))
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(
        totals.select(F.col("conv_id").alias("c"), F.col("range").alias("r"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before")), "offsets"
    )
    own = ranged.withColumn("own", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
    joined = own.join(offsets, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("range") == F.col("r")))
    return joined.withColumn("start", F.col("before") + F.col("own")).drop("c", "r", "before", "own", "range")


def _write(batches: Iterator[pa.RecordBatch], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("conv_id", kind), ("start", pa.int64()), ("text", pa.string()), ("tokens", pa.int64()), ("repeated", pa.int32()),
        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ])
    held: dict | None = None
    done: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            key = (row["conv_id"], row["window"])
            if held is None or held["key"] != key:
                if held:
                    done.append(held)
                held = {"key": key, "conv_id": row["conv_id"], "start": row["window"], "parts": [], "size": 0, "tokens": 0, "repeated": 0, "loss": []}
            head = f"{OPEN}{row['role']}\n"
            if row["repeat"]:
                held["repeated"] += 1
            elif row["target"]:
                at = held["size"] + len(head)
                held["loss"].append({"start": at, "end": at + len(row["body"])})
            held["parts"].append(f"{head}{row['body']}{CLOSE}")
            held["size"] += len(held["parts"][-1])
            held["tokens"] += row["tokens"]
        if done:
            yield pa.RecordBatch.from_pylist([{**w, "text": "".join(w["parts"])} for w in done], schema)
            done = []
    if held:
        yield pa.RecordBatch.from_pylist([{**held, "text": "".join(held["parts"])}], schema)


def chat_windows(
    turns: DataFrame,
    budget: int = BUDGET,
    history: int = HISTORY,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per window: conv_id, start, text, tokens, repeated, loss.

    `start` orders a conversation's windows, `repeated` counts the turns that
    open the window but belong to earlier ones, and `loss` lists the targets as
    code points, end exclusive.  A window has at most `budget` tokens, unless one
    turn alone is larger, which is never cut; the system turn is repeated where
    it takes at most a quarter of the budget.

    Null roles and texts count as empty.  Turns are taken by `turn`, nulls
    first; ties by role, then text; repeated rows are turns of their own.
    """
    history = min(history, budget // 4)
    stride = budget - budget // 4 - history
    rows = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).alias("turn"),
        _escaped(F.coalesce(F.col(role).cast("string"), F.lit("")), "\n").alias("role"),
        _escaped(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("body"),
        turn_tokens(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("tokens"),
    )
    placed = with_running_total(rows)
    # Turns that lie inside one stride of the running total share a window; one that
    # crosses into the next stride has a window of its own.
    first = F.floor(F.col("start") / stride)
    last = F.floor((F.col("start") + F.col("tokens") - 1) / stride)
    placed = placed.withColumn("slot", first * 2 + (last > first).cast("int"))
    placed = stored(placed.select("conv_id", "place", "role", "body", "tokens", "start", "slot"), "placed")
    windows = stored(placed.groupBy("conv_id", "slot").agg(F.min("start").alias("window")).withColumn("bucket", F.floor(F.col("window") / stride)), "windows")
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    named = windows.select(F.col("conv_id").alias("c"), F.col("slot").alias("s"), "window", "bucket")
    new = placed.join(named, same("conv_id", "c") & (F.col("slot") == F.col("s"))).select("conv_id", "window", "place", "role", "body", "tokens", F.lit(False).alias("repeat"))
    # A turn is repeated in windows that begin within `history` after it begins;
    # those lie in its end's stride or the next.
    ended = placed.withColumn("end", F.col("start") + F.col("tokens")).where(F.col("tokens") <= history)
    near = ended.withColumn("b", F.explode(F.array(F.floor(F.col("end") / stride), F.floor(F.col("end") / stride) + 1)))
    old = near.join(named, same("conv_id", "c") & (F.col("b") == F.col("bucket"))).where(
        (F.col("window") >= F.col("end")) & (F.col("window") <= F.col("start") + history)
    )
    leads = placed.where("role = 'system'").groupBy("conv_id").agg(F.min_by(F.struct("place", "role", "body", "tokens", "start"), "place").alias("lead"))
    lead = leads.select(F.col("conv_id").alias("l"), "lead").where(F.col("lead.tokens") <= budget // 4)
    opening = named.join(lead, same("c", "l")).where(F.col("window") > F.col("lead.start")).select(
        F.col("c").alias("conv_id"), "window", "lead.place", "lead.role", "lead.body", "lead.tokens", F.lit(True).alias("repeat")
    )
    old = old.select("conv_id", "window", "place", "role", "body", "tokens", F.lit(True).alias("repeat"))
    parts = new.unionByName(old).unionByName(opening).dropDuplicates(["conv_id", "window", "place"])
    keys = ["conv_id", "window"]
    parts = parts.withColumn("target", F.col("role") == TARGET).repartition(*keys).sortWithinPartitions(*keys, "place")
    kind = parts.schema["conv_id"].dataType
    arrow = parts.select("conv_id").limit(0).toArrow().schema.field("conv_id").type
    return parts.mapInArrow(lambda batches: _write(batches, arrow), WINDOW.format(id=kind.simpleString()))
