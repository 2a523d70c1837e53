"""Repair of conversations against an exhaustive search, a plain reading of the rules, and on odd rows."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from trailmark.llm import chat_repair
from trailmark.llm.chat_repair import ASSISTANT, NEXT, START

SCHEMA = "conv_id long, turn long, role string, text string, sign string, place int"
EMPTY = hashlib.sha256().hexdigest()


def search(signs: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """The cheapest repair with the first audit, comparing whole audits."""

    @lru_cache(None)
    def best(i: int, state: int, inserted: int) -> tuple[float, str]:
        ways = [(0, "")] if i == len(signs) and state in (START, ASSISTANT) else []

        def way(cost: int, edit: str, rest: tuple[float, str]) -> None:
            ways.append((cost + rest[0], edit + rest[1]))

        roles = [r for s, r in NEXT if s == state]
        if inserted < 3:
            for role in roles:
                if role != "s":
                    way(5, "I", best(i, NEXT[state, role], inserted + 1))
        if i < len(signs):
            role, fault = signs[i]
            way(2, "D", best(i + 1, state, 0))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role in roles:
                    way(extra, "K", best(i + 1, NEXT[state, role], 0))
                for new in roles:
                    if new != "s":
                        way(1 + extra, "R", best(i + 1, NEXT[state, new], 0))
        return min(ways, default=(float("inf"), ""))

    return best(0, START, 0)


def test_plans_equal_exhaustive_search():
    rng = random.Random(3)
    kinds = [(r, f) for r in chat_repair.ROLE_INITIALS for f in chat_repair.FAULTS]
    for _ in range(1500):
        signs = tuple(rng.choice(kinds[:12:4] if rng.random() < 0.6 else kinds) for _ in range(rng.randint(0, 9)))
        node = chat_repair.last_node()
        for role, fault in reversed(signs):
            node = chat_repair.node_before(node, chat_repair.letter(role, fault))
        assert (node.cost[START], chat_repair.audit(node)) == search(signs)


def plain_report(turns: list[tuple]) -> tuple:
    """Faults, cost, audit and digest of one conversation, read off the rules; ``turns`` are in order."""
    seen, signs = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        signs.append((role[:1] if role[:1] in ("s", "u", "a") else "?", fault))
    cost, audit = search(tuple(signs))
    made, left = [], list(turns)
    for edit in audit:
        role, text = left.pop(0)[1:] if edit != "I" else ("", "")
        turn_of_user = not made or made[-1][0] != "u"
        if edit != "D":
            made.append(f"{role if edit == 'K' else 'user' if turn_of_user else 'assistant'}:{text}")
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(f == name for _, f in signs) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(signs, signs[1:]))
    return gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(made).encode()).hexdigest()


def test_report_equals_the_rules_read_plainly(spark):
    # Made-up chats with every fault.
    rng = random.Random(5)
    says = ["Yes.", "No!", "Why?", "and then", "", " \n", "Ünd so."]
    rows, want = [], {}
    for conv in range(60):
        numbers = sorted(rng.sample(range(20), rng.randint(1, 8)))
        chat = [(t, rng.choice(["user", "assistant", "assistant", "system", "tool"]), rng.choice(says) if rng.random() < 0.4 else f"{t} is it.") for t in numbers]
        chat = [t for t in chat for _ in range(1 + (rng.random() < 0.15))]
        rows += [(conv, *t, "x", 1) for t in chat]
        want[conv] = plain_report(chat)
    rng.shuffle(rows)
    got = chat_repair.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.range(61).withColumnRenamed("id", "conv_id"))
    assert got.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want | {60: (0, 0, 0, 0, 0, 0, "", EMPTY)}


def test_odd_rows(spark):
    long = "word " * 100_000 + "end."
    rows = [(1, None, "user", long, None, None), (1, 2, "assistant", "Yes.", None, None), (2, None, None, None, None, None), (2, 3, None, "Hi.", None, None), (None, 1, "user", "Hi.", None, None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in chat_repair.repair_report(turns, turns).collect()}
    assert {c: (r.gaps, r.blank, r.audit) for c, r in got.items()} == {1: (0, 0, "KK"), 2: (0, 1, "DD")}
    assert got[2].repaired_sha256 == EMPTY
    made = chat_repair.apply_repairs(turns, chat_repair.plan_repairs(turns, turns)).collect()
    assert [tuple(r) for r in made] == [(1, 0, "user", long), (1, 1, "assistant", "Yes.")]
    none = turns.limit(0)
    assert chat_repair.repair_report(none, none).count() == 0
