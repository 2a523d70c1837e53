"""Repair of damaged conversations: the cheapest edits that give a legal order of roles.

A turn has at most one fault, the first that applies: it is ``blank`` (no text but white
space), a ``duplicate`` (its role and text came earlier in the conversation) or
``truncated`` (its text does not end a sentence). A legal conversation is empty, or an
optional system turn and then pairs of a user and an assistant turn. Each turn is kept
(K, free), given the role user or assistant (R, 1) or deleted (D, 2); empty turns may be
inserted (I, 5). Blank turns and duplicates must be deleted, and a truncated turn that
stays costs 5 more. The initials of the edits, in order, are the audit of a repair. Of
equally cheap repairs the one with the first audit in ASCII order is taken.

All that matters of a conversation is its signature, one letter for each turn's role and
fault. Many conversations end alike, so signatures are put together from their ends into
one acyclic automaton in which equal endings share their nodes. A node holds, for every
state of the grammar, the cost from there to the end and the first edit of the best audit;
the rest of the audit is that of the node and state which the edit leads to. Signatures
are sorted by their endings, so a task finishes each node once and remembers only the
nodes of one signature.

Turns are taken in order of ``turn`` (null first), then of role and of the text's digest. A
null role or text counts as one space. Rows without conv_id are left out. A conversation's
texts are streamed, and only its signature, a byte for each turn, is held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.session import shared_root

# What the grammar has seen: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
MAY_END = (START, ASSISTANT)
WANTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}

# A signature has one letter a turn: the role's place in ROLE_INITIALS and the fault's in FAULTS.
ROLE_INITIALS = "sua?"
FAULTS = ("", "blank", "duplicate", "truncated")

RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = float("inf")


def letter(role: str, fault: str) -> str:
    """The signature's letter for a turn. Roles are told apart by their initials."""
    initial = role[:1] if role[:1] in ("s", "u", "a") else "?"
    return chr(ord("A") + 4 * ROLE_INITIALS.index(initial) + FAULTS.index(fault))


def meaning(sign: str) -> tuple[str, str]:
    """Role initial and fault of a letter."""
    role, fault = divmod(ord(sign) - ord("A"), 4)
    return ROLE_INITIALS[role], FAULTS[fault]


@dataclass(frozen=True, slots=True)
class Node:
    """One ending of signatures. Lists have an entry for each state of the grammar."""

    cost: list[float]
    edit: list[str]
    state_after: list[int]
    rest: Node | None
    initial: str = ""
    faults: tuple[int, int, int] = (0, 0, 0)
    illegal: int = 0


def _with_insertions(cost: list[float], edit: list[str], after: list[int]) -> None:
    """Lets an empty turn come first wherever that is cheaper. Twice, as two may be needed."""
    for _ in range(2):
        for state, role in WANTED.items():
            then = NEXT[state, role]
            # An insertion sorts before a kept or renamed turn and after a deletion.
            if (INSERT + cost[then], "I") < (cost[state], edit[state] or "A"):
                cost[state], edit[state], after[state] = INSERT + cost[then], "I", then


def last_node() -> Node:
    """The end that all signatures share."""
    cost, edit, after = [0 if s in MAY_END else NEVER for s in range(4)], [""] * 4, [0] * 4
    _with_insertions(cost, edit, after)
    return Node(cost, edit, after, None)


def node_before(rest: Node, sign: str) -> Node:
    """The node whose endings are those of ``rest`` with one turn before them."""
    initial, fault = meaning(sign)
    extra = TRUNCATED if fault == "truncated" else 0
    cost, edit, after = [], [], []
    for state in range(4):
        ways = [(DELETE + rest.cost[state], "D", state)]
        if fault not in ("blank", "duplicate"):
            renamed = NEXT[state, WANTED[state]]
            ways.append((RENAME + extra + rest.cost[renamed], "R", renamed))
            if (state, initial) in NEXT:
                kept = NEXT[state, initial]
                ways.append((extra + rest.cost[kept], "K", kept))
        best = min(ways)
        cost.append(best[0]), edit.append(best[1]), after.append(best[2])
    _with_insertions(cost, edit, after)
    faults = tuple(n + (fault == name) for n, name in zip(rest.faults, FAULTS[1:]))
    broken = rest.rest is not None and initial + rest.initial not in LEGAL_PAIRS
    return Node(cost, edit, after, rest, initial, faults, rest.illegal + broken)


def audit(node: Node) -> str:
    """The edits of the best repair."""
    state, edits = START, []
    while True:
        edit = node.edit[state]
        if not edit:
            return "".join(edits)
        edits.append(edit)
        state = node.state_after[state]
        if edit != "I":
            node = node.rest


PLAN = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A plan for each signature. They come sorted by ``ending``, the signature read backwards."""
    path, before = [last_node()], ""
    for batch in batches:
        rows = []
        for ending in batch["ending"]:
            same = next((i for i, (a, b) in enumerate(zip_longest(ending, before)) if a != b), len(ending))
            del path[same + 1 :]
            for sign in ending[same:]:
                path.append(node_before(path[-1], sign))
            before, node = ending, path[-1]
            rows.append((ending, *node.faults, node.illegal, int(node.cost[START]), audit(node)))
        yield pd.DataFrame(rows, columns=["ending", *(f.split()[0] for f in PLAN.split(", "))])


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Signature and gaps of each conversation, from its turns in order. A row without a sign only names its conversation."""
    conv, signs, turns, first, last = None, [], 0, 0, 0

    def done() -> tuple:
        return conv, last - first + 1 - turns if turns else 0, "".join(reversed(signs))

    for batch in batches:
        rows = []
        for this, timed, turn, sign in zip(*(batch[c].tolist() for c in ("conv_id", "timed", "turn", "sign"))):
            if this != conv:
                if conv is not None:
                    rows.append(done())
                conv, signs, turns = this, [], 0
            if sign:
                signs.append(sign)
            if timed and (not turns or turn != last):
                first = first if turns else turn
                last, turns = turn, turns + 1
        yield pd.DataFrame(rows, columns=["conv_id", "gaps", "ending"])
    if conv is not None:
        yield pd.DataFrame([done()], columns=["conv_id", "gaps", "ending"])


def _turns(turns: DataFrame) -> DataFrame:
    rows = turns.filter("conv_id is not null")
    text, role = (F.coalesce(c, F.lit(" ")) for c in ("text", "role"))
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("text_key"))


def plan_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For every conv_id of ``conversations`` and ``turns``: missing turn numbers (``gaps``), faults, cost and audit."""
    shared_root(turns.sparkSession)
    # The text itself stays where it is: only its digest and what is wrong with it are shuffled.
    end = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    thin = _turns(turns).select("conv_id", "turn", "role", "text_key", fault.alias("fault"))
    named = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"))
    seen = "fault is not null and row_number() over (partition by conv_id, role, text_key order by turn) > 1"
    rows = thin.unionByName(named, allowMissingColumns=True).repartition("conv_id").withColumn("seen", F.expr(seen))
    ordered = rows.sortWithinPartitions("conv_id", "turn", "role", "text_key", "seen")
    letters = F.create_map(*(F.lit(x) for r in ROLE_INITIALS for f in FAULTS for x in (r + f, letter(r, f))))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("?")
    first_fault = F.when((F.col("fault") != "blank") & F.col("seen"), "duplicate").otherwise(F.col("fault"))
    flat = ordered.select("conv_id", F.col("turn").isNotNull().alias("timed"), F.coalesce("turn", F.lit(0)).alias("turn"), letters[F.concat(initial, first_fault)].alias("sign"))
    found = flat.mapInPandas(_signatures, "conv_id long, gaps long, ending string").checkpoint()
    endings = found.select("ending").distinct().repartitionByRange("ending").sortWithinPartitions("ending")
    return found.join(endings.mapInPandas(_solve, f"ending string, {PLAN}"), "ending").drop("ending")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, place (from 0), role and text. A conversation's rows stand together, in order."""
    texts = _turns(turns).withColumn("audit", F.lit(None).cast("string"))
    edits = plans.select("conv_id", "audit")
    # The audit of a conversation comes before its turns.
    ordered = texts.unionByName(edits, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text_key")

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, edits, at, state, place = None, "", 0, START, 0

        def put(role: str, text: str) -> None:
            nonlocal state, place
            state = NEXT[state, role[0]]
            rows.append((conv, place, role, text))
            place += 1

        def insert() -> None:
            nonlocal at
            while edits[at : at + 1] == "I":
                at += 1
                put(ROLES[WANTED[state]], "")

        for batch in batches:
            rows = []
            for this, role, text, plan in zip(*(batch[c] for c in ("conv_id", "role", "text", "audit"))):
                if plan is not None:
                    conv, edits, at, state, place = this, plan, 0, START, 0
                    insert()
                    continue
                edit, at = edits[at], at + 1
                if edit != "D":
                    put(role if edit == "K" else ROLES[WANTED[state]], text)
                insert()
            yield pd.DataFrame(rows, columns=["conv_id", "place", "role", "text"])

    return ordered.select("conv_id", "role", "text", "audit").mapInPandas(repair, "conv_id long, place long, role string, text string")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's ``role:text`` lines, read turn by turn."""
    conv, digest = None, sha256()
    for batch in batches:
        rows = []
        for this, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
            if this != conv:
                if conv is not None:
                    rows.append((conv, digest.hexdigest()))
                conv, digest = this, sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pd.DataFrame(rows, columns=["conv_id", "repaired_sha256"])
    if conv is not None:
        yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan of every conversation with the SHA-256 of its repaired turns, which is that of nothing if none is left."""
    plans = plan_repairs(turns, conversations).checkpoint()
    digests = apply_repairs(turns, plans).mapInPandas(_digests, "conv_id long, repaired_sha256 string")
    return plans.join(digests, "conv_id", "left").select(*plans.columns, F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"))
