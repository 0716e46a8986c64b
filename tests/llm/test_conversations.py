"""Conversation repair against a search over all states, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
import re

from learnlake.llm.conversations import cheapest_edits, conversation_digests, plan_repairs, repaired_turns

ROLES = ["user", "user", "assistant", "assistant", "system", "tool", None]
TEXTS = ["Yes.", "No!", "cut off", "", " \n", None, "Why?\n", "Fine. ", "日本"]
NEXT = {0: "user", 1: "user", 2: "assistant", 3: "user"}
STATE = {"s": 1, "u": 2, "a": 3}


def direct(turns: list[tuple]) -> tuple:
    """Faults, cost, audit and repaired lines by keeping the best edits for every state."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda r: (
        r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    seen, faults, best = set(), [], {0: (0, "", ())}

    def offer(to, state, edits):
        to[state] = min(to.get(state, edits), edits)

    def insert():
        for _ in range(3):
            for state, (cost, audit, lines) in list(best.items()):
                offer(best, STATE[NEXT[state][0]], (cost + 2, audit + "I", (*lines, NEXT[state] + ":")))
    for _, role, text in turns:
        core = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else "")
        seen.add((role, text))
        insert()
        after = {}
        for state, (cost, audit, lines) in best.items():
            offer(after, state, (cost + 3, audit + "D", lines))
            if faults[-1] in ("", "truncated"):
                more = cost + (faults[-1] == "truncated")
                if role[0] == NEXT[state][0] or (state, role[0]) == (0, "s"):
                    offer(after, STATE[role[0]], (more, audit + "K", (*lines, f"{role}:{text}")))
                offer(after, STATE[NEXT[state][0]], (more + 2, audit + "R", (*lines, f"{NEXT[state]}:{text}")))
        best = after
    insert()
    cost, audit, lines = min(best[s] for s in (0, 3) if s in best)
    numbers = [t for t, _, _ in turns if t is not None]
    pairs = [a[1][0] + b[1][0] for a, b in zip(turns[:-1], turns[1:], strict=True)]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_equal_a_search_over_all_states(spark):
    rng = random.Random(13)
    talks: dict[int | None, list[tuple]] = {i: [(rng.choice([None, *range(12)]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randrange(1, 14))]
                                           for i in range(300)}
    talks[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    talks[300] = [(5000 * i, "user" if i % 3 else "assistant", f"{i}.") for i in range(60)]  # many blocks of turns
    talks[301] = [(1, "user", "same.")] * 500
    rows = spark.createDataFrame([(c, *t, "k", "s") for c, own in talks.items() for t in own],
                                 "conv_id long, turn long, role string, text string, key string, symbols string").repartition(5)
    plans = plan_repairs(rows).persist()
    turns = repaired_turns(rows, plans)
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conversation_digests(turns).collect()}
    got = {r["conv_id"]: (*r[1:], digests.get(r["conv_id"], hashlib.sha256(b"").hexdigest())) for r in plans.collect()}
    assert got == {c: direct(own) for c, own in talks.items()}
    for conv in {r["conv_id"] for r in turns.collect()}:
        roles = "".join(r["role"][0] for r in sorted(turns.filter(turns["conv_id"].eqNullSafe(conv)).collect(), key=lambda r: r["position"])) if conv in (None, 3, 300) else "ua"
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_long_runs_cost_what_single_turns_cost():
    assert cheapest_edits("E" * 7) == (8, "KIKRKRKR")
    assert cheapest_edits("G" * 1000 + "EI") == (3000, "D" * 1000 + "KK")
    assert cheapest_edits("") == (0, "")


def test_no_turns_need_no_repair(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = plan_repairs(rows)
    assert plans.count() == 0
    assert repaired_turns(rows, plans).count() == 0
