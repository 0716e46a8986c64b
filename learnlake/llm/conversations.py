"""Repair the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Turns are written as one symbol each (whose turn
it is and what is wrong with it), so a conversation is a short string, built in
Spark from blocks of turns.  The cheapest edits come from a min-plus dynamic
program over runs of equal symbols; texts never enter it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Costs of the edits Keep, Rerole, Delete and Insert, and of leaving a truncated turn.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
FAULTS = ["sound", "blank", "duplicate", "truncated"]
# A turn's symbol is a letter for its role's initial (s, u, a, other) and its fault.
_SYMBOLS = "ABCDEFGHIJKLMNOP"
_BLOCK = 4096  # turns
_SPACES = " \\t\\n\\x0B\\f\\r"

# What was kept last: nothing, system, user, assistant.  Next comes a user, but after a user an assistant.
_NEXT = (2, 2, 3, 2)
_ROLE = {2: "user", 3: "assistant"}
_INF = 1 << 60
Matrix = tuple[tuple[int, ...], ...]


def _times(a: Matrix, b: Matrix) -> Matrix:
    """Min-plus product: the cheapest way through a, then b."""
    return tuple(tuple(min(x + y for x, y in zip(row, column, strict=True)) for column in zip(*b, strict=True)) for row in a)


def _turn_edits(symbol: str) -> Iterator[tuple[str, int, int, int]]:
    """(edit, state before, state after, cost) of every way to treat a turn."""
    initial, fault = divmod(_SYMBOLS.index(symbol), 4)
    extra = TRUNCATED if fault == 3 else 0
    for state in range(4):
        yield "D", state, state, DELETE
        if fault in (0, 3):
            if initial + 1 == _NEXT[state] or (initial, state) == (0, 0):
                yield "K", state, initial + 1, KEEP + extra
            yield "R", state, _NEXT[state], REROLE + extra


def _inserts() -> Matrix:
    """The cost of getting from state to state by inserted turns alone."""
    one = tuple(tuple(0 if s == t else INSERT if _NEXT[s] == t else _INF for t in range(4)) for s in range(4))
    return _times(one, one)


@cache
def _power(symbol: str, exponent: int) -> Matrix:
    """The transition over ``2 ** exponent`` equal turns, inserted turns included."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _times(half, half)
    step = [[_INF] * 4 for _ in range(4)]
    for _, before, after, cost in _turn_edits(symbol):
        step[before][after] = min(step[before][after], cost)
    return _times(_inserts(), tuple(map(tuple, step)))


def _before(symbol: str, count: int, ahead: tuple[int, ...]) -> tuple[int, ...]:
    """The cost from each state before a run of equal turns, given that after it."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            ahead = tuple(min(x + y for x, y in zip(row, ahead, strict=True)) for row in _power(symbol, exponent))
    return ahead


@lru_cache(maxsize=1024)
def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of equally cheap ones, the first in ASCII order."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    end = tuple(min(row[0], row[3]) for row in _inserts())
    costs = [end]
    for symbol, count in reversed(runs):
        costs.append(_before(symbol, count, costs[-1]))
    state, audit = 0, []
    for i, (symbol, count) in enumerate(runs):
        after = costs[len(runs) - 1 - i]
        if (_SYMBOLS.index(symbol) & 3) in (1, 2):
            audit.append("D" * count)
            continue
        steps = [after]
        for _ in range(count):
            steps.append(_before(symbol, 1, steps[-1]))
        edits = [sorted(e for e in _turn_edits(symbol) if e[1] == s) for s in range(4)]
        for left in range(count, 0, -1):
            treated = False
            while not treated:
                # Edits are tried in ASCII order: D, I, K, R.
                options = [*[(e, t, c + steps[left - 1][t], True) for e, _, t, c in edits[state]],
                           ("I", _NEXT[state], INSERT + steps[left][_NEXT[state]], False)]
                edit, state, _, treated = min(o for o in options if o[2] == steps[left][state])
                audit.append(edit)
    while end[state]:
        audit.append("I")
        state = _NEXT[state]
    return costs[-1][0], "".join(audit)


def _turns(rows: DataFrame) -> DataFrame:
    """Conversation, turn, role and text, with nulls in the last two as one space, and a hash of the text."""
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                       F.coalesce("text", F.lit(" ")).alias("text")).withColumn("key", F.md5("text"))


def _symbol(fault: Column) -> Column:
    initial = F.substring("role", 1, 1)
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return F.substring(F.lit(_SYMBOLS), place * 4 + fault + 1, F.lit(1))


def conversation_symbols(rows: DataFrame) -> DataFrame:
    """(conv_id, symbols, gaps): each conversation's turns in order, one symbol a turn.

    Equal rows are counted before they move; symbols are joined by blocks of
    turns first, so that no task gathers more than a letter for each turn.
    """
    last = F.substring(F.regexp_replace("text", f"[{_SPACES}]+$", ""), -1, 1)
    fault = F.when(last == "", 1).when(~last.isin(".", "!", "?"), 3).otherwise(0)
    seen = ["conv_id", "role", "key"]
    turns = (_turns(rows).select(*seen, "turn", fault.alias("fault"))
             .groupBy(*seen, "turn").agg(F.count("*").alias("copies"), F.first("fault").alias("fault")))
    # A turn is a duplicate unless it is the first with its role and text; nulls come first.
    order = F.struct("turn")
    first = turns.groupBy(*seen).agg(F.min(order).alias("at")).select(
        *[F.col(c).alias(f"_{c}") for c in seen], F.col("at.turn").alias("_turn"), F.lit(True).alias("is_first"))
    marked = turns.join(first, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*seen, "turn"]], "left")
    again = F.when(F.col("fault") == 1, 1).otherwise(2)
    letters = F.concat(_symbol(F.when(F.col("is_first"), F.col("fault")).otherwise(again)),
                       F.repeat(_symbol(again), (F.col("copies") - 1).cast("int")))
    joined = lambda parts: F.array_join(F.transform(F.sort_array(F.collect_list(parts)), lambda x: x["letters"]), "")
    blocks = (marked.withColumn("letters", letters).groupBy("conv_id", F.floor(F.col("turn") / _BLOCK).alias("block"))
              .agg(joined(F.struct("turn", "role", "key", "letters")).alias("letters"), F.min("turn").alias("low"),
                   F.max("turn").alias("high"), F.count_distinct("turn").alias("kinds")))
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("kinds"), F.lit(0))
    return blocks.groupBy("conv_id").agg(joined(F.struct("block", "letters")).alias("symbols"), gaps.alias("gaps"))


def _edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        symbols = batch.column("symbols").to_pylist()
        cost, audit = zip(*map(cheapest_edits, symbols), strict=True) if symbols else ((), ())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cost, pa.int64()), pa.array(audit, pa.string())],
                                         names=[*batch.schema.names, "cost", "audit"])


def plan_repairs(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``rows`` (conv_id, turn, role, text) and the cheapest repair.

    Returns (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit).
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose role
    initials are not su, ua or au, and ``audit`` names the edits in order: Keep,
    Rerole, Delete, Insert.

    * Turns are ordered by number, nulls first; those with one number by role, then by a hash of their text.
    * A null role or text counts as one space.  A null conv_id is a conversation of its own.
    * Blank turns and turns whose role and text came before are deleted; repeated rows are such turns.
    * An empty table gives no rows; columns other than the four are ignored.
    * The audit is one string, so a conversation can have up to 2**31 edits.
    """
    spelled = conversation_symbols(rows)
    kind = spelled.schema["conv_id"].dataType.simpleString()
    planned = spelled.mapInArrow(_edit_batches, f"conv_id {kind}, symbols string, gaps long, cost long, audit string")
    count = lambda fault: F.length(F.translate("symbols", "".join(s for i, s in enumerate(_SYMBOLS) if i % 4 != fault), "")).cast("long")
    initials = F.translate("symbols", _SYMBOLS, "ssssuuuuaaaaxxxx")
    # Each neighbour pair is legal or not; a lookahead lets matches share a letter.
    legal = F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    return planned.select("conv_id", "gaps", *[count(i).alias(f) for i, f in enumerate(FAULTS) if i],
                          (F.length("symbols") - 1 - legal).cast("long").alias("illegal"), "cost", "audit")


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that ``plans`` leaves or adds: (conv_id, position, role, text), positions from 0.

    The rows of a conversation stream through one task in order, one at a
    time; inserted turns have an empty text.
    """
    turns = _turns(rows).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select("conv_id", "audit").withColumn("head", F.lit(0))
    both = heads.unionByName(turns.withColumn("head", F.lit(1)), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "head", "turn", "role", "key").select("conv_id", "audit", "role", "text")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_apply_edits, f"conv_id {kind}, position long, role string, text string")


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, which comes first, to the turns after it."""
    conv, audit, at, tail, state, position = None, "", 0, 0, 0, 0
    for batch in batches:
        out: list[tuple] = []

        def put(role: str, text: str) -> None:
            nonlocal position, state
            out.append((conv, position, role, text))
            position, state = position + 1, {"s": 1, "u": 2, "a": 3}[role[0]]

        for i in range(len(batch)):
            conv_id, plan, role, text = (c[i].as_py() for c in batch.columns)
            if plan is not None:
                conv, audit, at, tail, state, position = conv_id, plan, 0, len(plan.rstrip("I")), 0, 0
            else:
                while audit[at] == "I":
                    put(_ROLE[_NEXT[state]], "")
                    at += 1
                if audit[at] != "D":
                    put(role if audit[at] == "K" else _ROLE[_NEXT[state]], text)
                at += 1
            if at == tail:  # nothing but inserted turns is left
                for _ in range(len(audit) - tail):
                    put(_ROLE[_NEXT[state]], "")
        columns = list(zip(*out, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()], strict=True)],
            names=["conv_id", "position", "role", "text"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): a SHA-256 of each conversation's ``role:text`` lines, as ``repaired_turns`` orders them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if position == 0:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield _digest_rows(done, batch.schema.field(0).type)
        if digest:
            yield _digest_rows([(conv, digest.hexdigest())], batch.schema.field(0).type)
    return turns.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*rows, strict=True) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])
