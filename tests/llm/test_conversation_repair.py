"""Conversation repair against a plain search over all edits. All conversations are made up for the tests."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from hashlib import md5, sha256

import numpy as np

from admitlake.llm import conversation_repair as repair

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
TURNS = "conv_id long, turn long, role string, text string, cost string, audit string"


def judged(rows: list[tuple]) -> list[tuple]:
    """Role, text and first fault of each turn, in order."""
    key = lambda r: (r[0] is not None, r[0] or 0, r[1] or "", md5((r[2] or "").encode()).digest())
    seen, out = set(), []
    for _, role, text in sorted(rows, key=key):
        role, text = role or "", text or ""
        told = text.strip(repair.WHITE_SPACE)
        fault = "blank" if not told else "duplicate" if (role, text) in seen else "truncated" if told[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def cheapest(turns: list[tuple]) -> tuple[int, str, list[str]]:
    """Cost, edits and lines of the best repair: the first to come out of a queue by cost and edits."""
    seen, queue = set(), [(0, "", 0, "", ())]
    while True:
        cost, audit, i, state, out = heapq.heappop(queue)
        if i == len(turns) and state in ("", "a"):
            return cost, audit, list(out)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        ways = [(5, "I", i, full, "") for full in ("user", "assistant")]
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, state, out))
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                ways += [(extra, "K", i + 1, role, text), *((extra + 1, "R", i + 1, full, text) for full in ("user", "assistant"))]
        for more, edit, to, role, text in ways:
            if (state, role[:1]) in NEXT:
                heapq.heappush(queue, (cost + more, audit + edit, to, role[:1], (*out, f"{role}:{text}")))


def made_up(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "so it", " \t", "", None, "One.\n", "two"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    rows = []
    for conv in range(n):
        for turn in range(rng.randint(1, 9)):
            row = (conv, None if rng.random() < 0.1 else turn * rng.randint(1, 2), rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"{turn}.")
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [(None, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(4)]
    # A long conversation, which several tasks search, with a very long text.
    rows += [(-5, i, ("user", "assistant")[i % 2 if i % 97 else 0], f"{i}" + "." * (i % 13 > 0) + " " * (i % 3)) for i in range(3000)]
    return [*rows, (-5, 3000, "user", "word " * 100_000)]


def test_repairs_equal_a_plain_search(spark):
    rows = made_up(1, 150)
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS).repartition(7)
    plan = repair.plan_repairs(table).cache()
    found = {r.conv_id: r for r in plan.collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in repair.digest_turns(repair.repair_turns(table, plan)).collect()}
    conversations = defaultdict(list)
    for conv, *turn in rows:
        conversations[conv].append(tuple(turn))
    assert found.keys() == conversations.keys()
    for conv, turns in conversations.items():
        in_order, numbers = judged(turns), {t for t, *_ in turns if t is not None}
        cost, audit, lines = cheapest(in_order)
        row = found[conv]
        assert (row.cost, row.audit) == (cost, audit), (in_order, row.audit, audit)
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [row.blank, row.duplicate, row.truncated] == [sum(t[2] == f for t in in_order) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(in_order, in_order[1:], strict=False))
        assert digests.get(conv, sha256().hexdigest()) == sha256("\n".join(lines).encode()).hexdigest()


def test_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], TURNS)
    plan = repair.plan_repairs(none)
    assert plan.count() == 0 and repair.repair_turns(none, plan).count() == 0


def test_rules_stand_for_the_sequence_they_replaced():
    rng = np.random.default_rng(3)
    for symbols in (rng.integers(0, 3, 500), np.zeros(333, dtype=np.int64), np.zeros(0, dtype=np.int64)):
        left, rules = repair.re_pair(symbols.copy())

        def expand(symbol: int) -> list[int]:
            first = len(repair.SYMBOLS)
            return [symbol] if symbol < first else [s for half in rules[symbol - first] for s in expand(half)]

        assert [s for symbol in left.tolist() for s in expand(symbol)] == symbols.tolist()
    assert len(left) == 0


def test_matrices_of_parts_join_to_that_of_the_whole():
    symbols = np.random.default_rng(5).integers(0, 9, 60)
    whole = repair.run_matrices(symbols, np.array([0]))[0]
    parts = repair.run_matrices(symbols, np.array([0, 17, 40]))
    joined = repair.product(repair.product(parts[0], parts[1]), parts[2])
    told = lambda m: [[way and (way[0], repair.spell(way[1])) for way in row] for row in m]
    assert told(joined) == told(whole)
