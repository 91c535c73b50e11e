"""Repairs of conversations, against a plain search for the cheapest edits. All turns are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from tillroll.llm import conversations
from tillroll.llm.conversations import repair_conversations

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
WELL_FORMED = re.compile(r"(s?(ua)+)?")


def cheapest(marks: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and first edits, by the role given last; marks are (role initial, fault)."""

    def insert(best):
        for _ in range(4):
            for state, (cost, edits) in list(best.items()):
                put(best, NEXT[state], cost + 3, edits + "I")

    def put(best, state, cost, edits):
        best[state] = min(best.get(state, (cost, edits)), (cost, edits))

    best = {"": (0, "")}
    for initial, fault in marks:
        insert(best)
        after = {}
        for state, (cost, edits) in best.items():
            put(after, state, cost + 4, edits + "D")
            if fault not in "bd":
                extra = 3 * (fault == "t")
                put(after, NEXT[state], cost + extra + 3, edits + "R")
                if initial == NEXT[state] or (initial, state) == ("s", ""):
                    put(after, initial, cost + extra, edits + "K")
        best = after
    insert(best)
    return min(best[state] for state in ("", "a") if state in best)


def faults(turns: list[tuple]) -> list[tuple[str, str]]:
    seen, marks = set(), []
    for _, role, text in turns:
        words = (text or "").encode().split()
        fault = "b" if not words else "d" if (role, text) in seen else "-" if words[-1][-1:] in (b".", b"!", b"?") else "t"
        seen.add((role, text))
        marks.append(((role or " ")[:1] or " ", fault))
    return marks


def made_up_conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(11)
    found = {}
    for number in range(400):
        turns = []
        for turn in range(rng.randrange(1, 12)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = rng.choice([f"Say {turn}.", f"Say {turn}!  ", "Again?", "cut off", f"cut {turn}", "", " \n", None])
            turns += [(rng.choice([turn, turn, turn, turn + 3, None]), role, text)] * rng.choice([1, 1, 1, 1, 2])
        found[number] = turns
    found[None] = [(0, "user", "No number."), (1, "assistant", "None?")]
    found[9_999] = [(turn, ("user", "assistant")[turn % 3 % 2], f"Long talk {turn // 2}.") for turn in range(700)]
    return found


def in_order(turns: list[tuple]) -> list[tuple]:
    return sorted(turns, key=lambda t: tuple((v is not None, v if v is not None else 0) for v in t))


def test_repairs_are_the_cheapest(spark, monkeypatch):
    monkeypatch.setattr(conversations, "_PART_BITS", 4)  # conversations are gathered in many parts
    made = made_up_conversations()
    rows = [(conv, *turn, 7) for conv, turns in made.items() for turn in turns]
    random.Random(1).shuffle(rows)
    audits, edited = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int").repartition(4))
    steps = defaultdict(list)
    for row in edited.collect():
        steps[row["conv_id"]].append((row["place"], row["step"], row["edit"], row["role"], row["text"]))
    found = audits.collect()
    assert {row["conv_id"] for row in found} == set(made) and len(found) == len(made)
    for row in found:
        turns = in_order(made[row["conv_id"]])
        marks = faults(turns)
        assert (row["cost"], row["audit"]) == cheapest(marks)
        kinds = [fault for _, fault in marks]
        assert (row["blank"], row["duplicate"], row["truncated"]) == (kinds.count("b"), kinds.count("d"), kinds.count("t"))
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(marks, marks[1:]))
        numbers = {t for t, _, _ in turns if t is not None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)

        done = sorted(steps[row["conv_id"]], key=lambda s: s[:2])
        assert "".join(s[2] for s in done) == row["audit"]
        assert WELL_FORMED.fullmatch("".join(s[3][0] for s in done if s[2] != "D"))
        given = iter(turns)
        for _, _, edit, role, text in done:
            if edit == "I":
                assert text == "" and role in ("user", "assistant")
            else:
                turn = next(given)
                assert text == turn[2] and (edit == "R" or role == turn[1])


def test_no_turns(spark):
    audits, edited = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert audits.count() == edited.count() == 0
