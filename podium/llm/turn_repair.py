"""Cheapest repair of damaged conversations.

A conversation should be an optional system turn, then a user and an assistant turn
in turn.  Rows are kept, given another role, deleted or preceded by an empty turn, each
at a price, and blank or repeated rows have to go.  After each row only one of four
things matters: nothing said yet, or who spoke last.  So the cheapest edits follow from
backward costs, one vector of four per row.

A conversation is cut into blocks that grow with their distance from its start: n
rows make about sqrt(n) blocks of at most about sqrt(n) rows.  Vectors are kept
at the blocks' borders only.  A block's own vectors are worked out again when its edits
are listed, walking forward and always taking the first edit, in ASCII order of
its initial, that the costs allow.  Blocks are rows of a table, so a very long
conversation spreads over many tasks.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.frames import stored
from podium.operators.positions import with_position

REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
FIRST_BLOCK = 64

_BLANKS = " \t\n\x0b\x0c\r"
_ENDS = (".", "!", "?")
# States: nothing said, then after a system, user or assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
# A row's code: 3 * (who speaks: nobody known, system, user, assistant) + (fine, has to go, unfinished).
_FIRST_CODE = ord("A")
_GOES, _CUT = 1, 2
_FAR = 1 << 40
# Listed edits: D delete, K keep, U and A rerole, u and a insert; each row's end with the row's own.
_ROW_EDITS = r"[ua]*[DKUA](?:[ua]+$)?"
_LEGAL = {(_SYSTEM, _USER), (_USER, _ASSISTANT), (_ASSISTANT, _USER)}


def _before_inserting(costs: list[int]) -> tuple[int, ...]:
    """Costs at a place, from those without an inserted turn there."""
    user = min(costs[_USER], INSERT + costs[_ASSISTANT])
    assistant = min(costs[_ASSISTANT], INSERT + costs[_USER])
    return min(costs[_START], INSERT + user), min(costs[_SYSTEM], INSERT + user), user, assistant


_END = _before_inserting([0, _FAR, _FAR, 0])


def _kept(state: int, code: str) -> int | None:
    """The state after keeping a row, if it may stand there."""
    speaker = (ord(code) - _FIRST_CODE) // 3
    fits = speaker == _NEXT[state] or (speaker == _SYSTEM and state == _START)
    return speaker if fits else None


def _costs_before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a row, from those after it."""
    fault, out = (ord(code) - _FIRST_CODE) % 3, []
    for state in range(4):
        cost = DELETE + after[state]
        if fault != _GOES:
            stays = UNFINISHED * (fault == _CUT)
            cost = min(cost, REROLE + stays + after[_NEXT[state]])
            if (then := _kept(state, code)) is not None:
                cost = min(cost, stays + after[then])
        out.append(cost)
    return _before_inserting(out)


@lru_cache(1 << 15)
def crossing(codes: str) -> list[int]:
    """The cheapest way through a block from each state to each state, four by four."""
    columns = []
    for state in range(4):
        costs = tuple(0 if k == state else _FAR for k in range(4))
        for code in reversed(codes):
            costs = _costs_before(code, costs)
        columns.append(costs)
    return [columns[k % 4][k // 4] for k in range(16)]


@lru_cache(1 << 15)
def edits_from_each_state(codes: str, after: tuple[int, ...] | None, first: bool) -> list[dict]:
    """A block's edits, and the state they lead to, for every state it may begin in.

    `after` holds the costs at its end; the last block has none and closes the conversation.
    """
    vectors = [_END if after is None else after]
    for code in reversed(codes):
        vectors.append(_costs_before(code, vectors[-1]))
    vectors.reverse()
    out = []
    for state in range(1 if first else 4):
        edits, at = [], 0
        while at < len(codes) or (after is None and state in (_SYSTEM, _USER)):
            cost, then = vectors[at][state], _NEXT[state]
            whom = "u" if then == _USER else "a"
            if at == len(codes):
                edits.append(whom)
                state = then
                continue
            fault = (ord(codes[at]) - _FIRST_CODE) % 3
            stays = UNFINISHED * (fault == _CUT)
            if cost == DELETE + vectors[at + 1][state]:
                edits.append("D")
            elif cost == INSERT + vectors[at][then]:
                edits.append(whom)
                state = then
                continue
            elif (kept := _kept(state, codes[at])) is not None and cost == stays + vectors[at + 1][kept]:
                edits.append("K")
                state = kept
            else:
                edits.append(whom.upper())
                state = then
            at += 1
        out.append({"state": state, "edits": "".join(edits)})
    return out


def _illegal(codes: str) -> int:
    speakers = [(ord(c) - _FIRST_CODE) // 3 for c in codes]
    return sum(pair not in _LEGAL for pair in zip(speakers, speakers[1:]))


def _block_facts(codes: pa.Array) -> pa.Array:
    rows = codes.to_pylist()
    values = [pa.array(map(crossing, rows), pa.list_(pa.int64())), pa.array(map(_illegal, rows), pa.int64()), pa.array([c[0] + c[-1] for c in rows], pa.string())]
    return pa.StructArray.from_arrays(values, ["crossing", "illegal", "ends"])


def _checkpoints(blocks: pa.Array) -> pa.Array:
    """For each conversation, given its blocks in order: the costs after each block, its total cost and illegal neighbours."""
    out = []
    for own in blocks.to_pylist():
        costs, after = _END, []
        for k, block in enumerate(reversed(own)):
            after.append(list(costs) if k else None)
            way = block["facts"]["crossing"]
            costs = tuple(min(way[4 * s + t] + costs[t] for t in range(4)) for s in range(4))
        ends = [b["facts"]["ends"] for b in own]
        illegal = sum(b["facts"]["illegal"] for b in own) + sum(_illegal(a[1] + b[0]) for a, b in zip(ends, ends[1:]))
        out.append({"after": after[::-1], "cost": costs[_START], "illegal": illegal})
    kind = pa.struct([("after", pa.list_(pa.list_(pa.int64()))), ("cost", pa.int64()), ("illegal", pa.int64())])
    return pa.array(out, kind)


def _listed(codes: pa.Array, after: pa.Array, first: pa.Array) -> pa.Array:
    rows = zip(codes.to_pylist(), after.to_pylist(), first.to_pylist())
    kind = pa.list_(pa.struct([("state", pa.int32()), ("edits", pa.string())]))
    return pa.array([edits_from_each_state(c, a and tuple(a), f) for c, a, f in rows], kind)


def _begun(blocks: pa.Array) -> pa.Array:
    """The state in which each block of a conversation begins."""
    out = []
    for own in blocks.to_pylist():
        states = [_START]
        for block in own:
            states.append(block["states"][states[-1]])
        out.append(states[:-1])
    return pa.array(out, pa.list_(pa.int32()))


def _in_order(*columns: str | Column) -> Column:
    return F.array_sort(F.collect_list(F.struct("block", *columns)))


def _same(left: DataFrame, right: DataFrame, *keys: str) -> tuple[DataFrame, list[Column]]:
    """`right` with its keys renamed, and the condition that they equal those of `left`; null equals null."""
    right = right.withColumnsRenamed({k: f"{k}_" for k in keys})
    return right, [left[k].eqNullSafe(right[f"{k}_"]) for k in keys]


def _joined(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    right, same = _same(left, right, *keys)
    return left.join(right, same, how).drop(*(f"{k}_" for k in keys))


def repair(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Conversations repaired at the lowest cost, and one audit row for each.

    The first table holds the repaired turns: conv_id, position, step, role, text
    (in the order of position and step).  The second has conv_id, gaps (turn numbers
    missing between the first and the last), blank, duplicate, truncated (rows by
    their first fault), illegal (neighbours whose roles don't follow each other), cost,
    and audit: the edits' initials in order (Delete, Insert, Keep, Rerole).

    Rows come in order of their turn, null turns first; rows of one turn in a
    fixed order, equal ones side by side.  A null role or text is read as one space, and
    null conversation ids are one conversation.  An empty table gives none.
    """
    space = lambda name: F.coalesce(F.col(name), F.lit(" "))
    rows = conversations.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), space(role).alias("role"), space(text).alias("text"))
    said = F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    placed = with_position(rows.withColumn("said", said), ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("said").asc()], kind="bigint")

    first = placed.groupBy("conv_id", "said").agg(F.min("position").alias("position")).select("conv_id", "position", F.lit(True).alias("first"))
    words = F.rtrim(F.col("text"), F.lit(_BLANKS))
    fault = F.when(words == "", "blank").when(~F.right(words, F.lit(1)).isin(*_ENDS), "truncated")
    initial = F.substring("role", 1, 1)
    speaker = F.when(initial == "s", _SYSTEM).when(initial == "u", _USER).when(initial == "a", _ASSISTANT).otherwise(_START)
    block = F.floor(F.sqrt(F.floor((F.col("position") - 1) / FIRST_BLOCK)))
    light = placed.select("conv_id", "turn", "position", block.alias("block"), fault.alias("fault"), speaker.alias("speaker"))
    judged = _joined(light, first, "conv_id", "position", how="left")
    judged = judged.withColumn("fault", F.when((F.col("fault") == "blank") | F.col("first"), F.col("fault")).otherwise("duplicate"))
    fate = F.when(F.col("fault").isin("blank", "duplicate"), _GOES).when(F.col("fault") == "truncated", _CUT).otherwise(0)
    judged = stored(judged.withColumn("code", F.char(_FIRST_CODE + 3 * F.col("speaker") + fate)), "judged_turns")

    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "code"))), lambda r: r["code"]), "")
    blocks = judged.groupBy("conv_id", "block").agg(codes.alias("codes"), F.min("position").alias("begins"))
    facts = F.arrow_udf(_block_facts, "struct<crossing:array<bigint>,illegal:bigint,ends:string>")
    blocks = stored(blocks.withColumn("facts", facts("codes")), "turn_blocks")
    checkpoints = F.arrow_udf(_checkpoints, "struct<after:array<array<bigint>>,cost:bigint,illegal:bigint>")
    whole = stored(blocks.groupBy("conv_id").agg(_in_order("facts").alias("own")).select("conv_id", checkpoints("own").alias("own")).select("conv_id", "own.*"), "turn_costs")

    after = whole.select("conv_id", F.posexplode("after").alias("block", "after"))
    listed = F.arrow_udf(_listed, "array<struct<state:int,edits:string>>")
    blocks = _joined(blocks.select("conv_id", "block", "begins", "codes"), after, "conv_id", "block")
    blocks = stored(blocks.select("conv_id", "block", "begins", listed("codes", "after", F.col("block") == 0).alias("ways")), "turn_edits")
    begun = F.arrow_udf(_begun, "array<int>")
    states = blocks.groupBy("conv_id").agg(_in_order(F.col("ways.state").alias("states")).alias("own"))
    states = states.select("conv_id", F.posexplode(begun("own")).alias("block", "begun"))
    chosen = _joined(blocks, states, "conv_id", "block").select("conv_id", "block", "begins", F.element_at("ways", F.col("begun") + 1)["edits"].alias("edits"))
    chosen = stored(chosen, "chosen_edits")

    initials = F.translate(F.array_join(F.transform(_in_order("edits"), lambda b: b["edits"]), ""), "UAua", "RRII")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps")
    audits = judged.groupBy("conv_id").agg(gaps, count("blank"), count("duplicate"), count("truncated"))
    audits = _joined(_joined(audits, whole.select("conv_id", "illegal", "cost"), "conv_id"), chosen.groupBy("conv_id").agg(initials.alias("audit")), "conv_id")

    by_row = chosen.select("conv_id", "begins", F.posexplode(F.regexp_extract_all("edits", F.lit(_ROW_EDITS), F.lit(0))).alias("place", "edits"))
    by_row = by_row.select("conv_id", (F.col("begins") + F.col("place")).alias("position"), "edits")
    turns = _joined(placed.select("conv_id", "position", "role", "text"), by_row.where(F.col("edits") != "D"), "conv_id", "position")
    turns = turns.select("conv_id", "position", "role", "text", F.posexplode(F.split("edits", "")).alias("step", "edit")).where(~F.col("edit").isin("D", ""))
    edit = F.col("edit")
    role_now = F.when(edit == "K", F.col("role")).when(F.lower(edit) == "u", "user").otherwise("assistant")
    text_now = F.when(edit.isin("u", "a"), "").otherwise(F.col("text"))
    return turns.select("conv_id", "position", "step", role_now.alias("role"), text_now.alias("text")), audits
