"""Repair the structure of conversations at the least cost.

A conversation is well formed if its roles are nothing, or an optional system
turn followed by pairs of a user and an assistant turn. A repair keeps turns,
gives them another role, deletes them or inserts empty ones; blank and repeated
turns must go, and a turn that breaks off costs extra if it stays. Of all
cheapest repairs the one whose edits, written K, R, D and I in order, come
first in ASCII order is taken.

The cheapest repair follows from a vector with one number for each state that
the repaired conversation can be in: what the rest will cost from there. Such
vectors differ in few ways once their least value is taken off, so a table
built in advance tells, for every vector and every block of four turns, the
vector before the block and the cost added (the Four Russians' method). A
conversation is gone through from its end, one look-up per block. Then each
block is expanded, again backwards, to read off the edits from its start; ties
are settled there, turn by turn, with all costs at hand.

A range sort puts the turns in order, so a very long conversation is spread
over many tasks; only two characters for each turn are brought together.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import staged

REROLE, DELETE, INSERT, KEEP_TRUNCATED = 3, 4, 3, 3
#: Turns in a block of the table.
BLOCK = 4

# States: the role given last.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT_TURN = (_USER, _USER, _ASSISTANT, _USER)
#: What the end costs from each state: the turns to insert until the last one is the assistant's.
_END = (0, 2 * INSERT, INSERT, 0)
#: Turns as symbols: 0 must go; else 1 + role (other, system, user, assistant) + 4 if it breaks off.
_SYMBOLS = 9
_ROLES = {"s": 1, "u": 2, "a": 3}
#: Turns of a conversation that are gathered at a time, as a power of two.
_PART_BITS = 12

_AUDIT = "struct<gaps: bigint, blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint, cost: bigint, plans: array<string>>"


def _choices(symbol: int, state: int):
    """(edit, cost, next state) of what can be done with a turn itself; U and A give it the user's or the assistant's role."""
    yield "D", DELETE, state
    if symbol:
        role, extra = (symbol - 1) % 4, KEEP_TRUNCATED * (symbol > 4)
        if role == _SYSTEM and state == _NOTHING or role in (_USER, _ASSISTANT) and role == _NEXT_TURN[state]:
            yield "K", extra, role
        yield "UA"[_NEXT_TURN[state] - _USER], REROLE + extra, _NEXT_TURN[state]


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs from each state before a turn, given those after it."""
    costs = [min(cost + after[then] for _, cost, then in _choices(symbol, state)) for state in range(4)]
    for _ in range(3):  # turns inserted before it
        costs = [min(costs[state], INSERT + costs[_NEXT_TURN[state]]) for state in range(4)]
    return tuple(costs)


class BlockTable:
    """The vector before, and the cost added, for every vector and every block of turns."""

    def __init__(self):
        self.vectors = [_END]
        number, one = {_END: 0}, []
        for vector in self.vectors:  # grows while new ones are met
            row = []
            for symbol in range(_SYMBOLS):
                costs = _before(symbol, vector)
                least = min(costs)
                rest = tuple(c - least for c in costs)
                if rest not in number:
                    number[rest] = len(self.vectors)
                    self.vectors.append(rest)
                row.append((number[rest], least))
            one.append(row)
        self.one = one
        single = np.array(one)
        blocks = np.arange(_SYMBOLS**BLOCK)
        vector = np.repeat(np.arange(len(one))[:, None], len(blocks), 1)
        cost = np.zeros_like(vector)
        for place in range(BLOCK):  # the last turn of a block is its lowest digit
            symbol = blocks // _SYMBOLS**place % _SYMBOLS
            cost += single[vector, symbol, 1]
            vector = single[vector, symbol, 0]
        self.vector, self.cost = vector.tolist(), cost.tolist()
        self.expanded: dict[tuple, tuple[list[str], int]] = {}

    def expand(self, symbols: tuple[int, ...], after: int, state: int) -> tuple[list[str], int]:
        """The edits of a block, one string for each turn, and the state they lead to."""
        key = symbols, after, state
        if key not in self.expanded:
            costs = [self.vectors[after]]
            for symbol in reversed(symbols):
                costs.append(_before(symbol, costs[-1]))
            costs.reverse()
            edits = []
            for symbol, now, then in zip(symbols, costs, costs[1:]):
                done = ""
                while True:
                    options = {edit: following for edit, cost, following in _choices(symbol, state) if cost + then[following] == now[state]}
                    inserted = _NEXT_TURN[state]
                    if "D" not in options and INSERT + now[inserted] == now[state]:
                        done, state = done + "ua"[inserted - _USER], inserted
                        continue
                    edit = next(e for e in "DKUA" if e in options)
                    edits.append(done + edit)
                    state = options[edit]
                    break
            self.expanded[key] = edits, state
        return self.expanded[key]

    def repair(self, symbols: list[int]) -> tuple[int, list[str]]:
        """The least cost, and the edits of each turn: D, K, U, A, after u and a for turns inserted before it.

        The last one also ends with the turns inserted after it.
        """
        first = len(symbols) % BLOCK
        vector, total, after = 0, 0, []
        for at in range(len(symbols) - BLOCK, first - 1, -BLOCK):
            after.append(vector)
            code = 0
            for symbol in symbols[at : at + BLOCK]:
                code = code * _SYMBOLS + symbol
            total += self.cost[vector][code]
            vector = self.vector[vector][code]
        after.append(vector)
        for symbol in reversed(symbols[:first]):
            vector, cost = self.one[vector][symbol]
            total += cost
        edits, state = self.expand(tuple(symbols[:first]), after.pop(), _NOTHING)
        edits = list(edits)
        for at in range(first, len(symbols), BLOCK):
            found, state = self.expand(tuple(symbols[at : at + BLOCK]), after.pop(), state)
            edits += found
        total += self.vectors[vector][_NOTHING]
        if edits:
            edits[-1] += {_SYSTEM: "ua", _USER: "a"}.get(state, "")
        return total, edits


@lru_cache(maxsize=1)
def block_table() -> BlockTable:
    """The table, built once in each Python worker."""
    return BlockTable()


def _audit(parts: list[dict]) -> dict:
    """The audit of one conversation, given in parts that follow one another."""
    initials, faults = ("".join(p[name] for p in parts) for name in ("initials", "faults"))
    symbols = [0 if f in "bd" else 1 + _ROLES.get(i, 0) + 4 * (f == "t") for i, f in zip(initials, faults)]
    cost, edits = block_table().repair(symbols)
    numbered = [p for p in parts if p["low"] is not None]
    turns = sum(p["turns"] for p in numbered) - sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
    ends = np.cumsum([0, *(len(p["faults"]) for p in parts)]).tolist()
    return {
        "gaps": numbered[-1]["high"] - numbered[0]["low"] + 1 - turns if numbered else 0,
        "blank": faults.count("b"),
        "duplicate": faults.count("d"),
        "truncated": faults.count("t"),
        "illegal": sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:]))),
        "cost": cost,
        "plans": ["".join(edits[a:b]) for a, b in zip(ends, ends[1:])],
    }


def _audits(parts: pa.Array) -> pa.Array:
    found = [_audit(p) for p in parts.to_pylist()]
    kinds = {"plans": pa.list_(pa.string())}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "plans"]
    return pa.StructArray.from_arrays([pa.array([f[n] for f in found], kinds.get(n, pa.int64())) for n in names], names)


def _edit_letters(plan: Column) -> Column:
    """The edits of a plan, without the roles they give."""
    return F.translate(plan, "UAua", "RRII")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audits, one row for each conversation, and edited turns.

    turns needs conv_id, turn, role and text; other columns are not read. Turns
    of a conversation are in the order of turn, null first; the same turn number
    more than once is ordered by role, then text, null first. Null is a
    conversation like any other. An empty table gives two empty ones.

    Each turn has one fault at most: blank (nothing but ASCII white space, or
    null), duplicate (role and text were seen before in the conversation), or
    truncated (does not end in a full stop, exclamation or question mark).

    The audits have conv_id; gaps, the turn numbers missing between the least
    and the greatest; the counts of blank, duplicate and truncated turns, and
    of illegal neighbours, whose roles can't follow each other; the cost of the
    repair; and audit, its edits.

    The edited turns have conv_id, place and step, which give their order, edit
    (K, R, D or I), role and text. Those not deleted are the repaired
    conversation.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    ordered = staged(
        turns.select("conv_id", "turn", "role", "text").repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()),
        "ordered-turns",
    )
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    marked = ordered.select("conv_id", "turn", "role", "place", F.coalesce(last, F.lit("")).alias("last"), F.sha2("text", 256).alias("digest"))
    first = marked.where("last != ''").groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("last") == "", "b").when(F.col("first").isNull(), "d").when(F.col("last").isin(".", "!", "?"), "-").otherwise("t")
    initial = F.rpad(F.substring(F.coalesce("role", F.lit("")), 1, 1), 1, " ")
    faulty = marked.join(first, "place", "left").select("conv_id", "turn", "place", F.struct("place", initial.alias("initial"), fault.alias("fault")).alias("mark"))

    parts = (
        faulty.groupBy("conv_id", F.shiftright("place", _PART_BITS).alias("part"))
        .agg(F.sort_array(F.collect_list("mark")).alias("marks"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"))
        .select(
            "conv_id",
            F.struct(
                F.col("marks")[0]["place"].alias("place"),
                F.array_join("marks.initial", "").alias("initials"),
                F.array_join("marks.fault", "").alias("faults"),
                "low",
                "high",
                "turns",
            ).alias("part"),
        )
    )
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    audited = staged(whole.select("conv_id", F.col("parts.place").alias("places"), F.arrow_udf(_audits, _AUDIT)("parts").alias("audit")), "conversation-audits")

    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    audits = audited.select("conv_id", *(f"audit.{n}" for n in names), _edit_letters(F.array_join("audit.plans", "")).alias("audit"))

    plans = audited.select(F.explode(F.arrays_zip("places", F.col("audit.plans").alias("plans"))).alias("part"))
    each = plans.select("part.places", F.posexplode(F.regexp_extract_all("part.plans", F.lit("([ua]*[DKUA](?:[ua]+$)?)"), 1)).alias("turn", "plan"))
    edits = each.select((F.col("places") + F.col("turn")).alias("place"), "plan")
    steps = ordered.join(edits, "place").select("conv_id", "place", F.posexplode(F.split("plan", "")).alias("step", "letter"), "role", "text")
    role = F.when(F.lower("letter") == "u", "user").when(F.lower("letter") == "a", "assistant").otherwise(F.col("role"))
    edited = steps.select(
        "conv_id", "place", "step", _edit_letters(F.col("letter")).alias("edit"), role.alias("role"), F.when(F.col("letter").isin("u", "a"), "").otherwise(F.col("text")).alias("text")
    )
    return audits, edited
