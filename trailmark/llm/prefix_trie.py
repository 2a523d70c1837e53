"""Trie of the beginnings that conversations share.

Each distinct sequence of first turns is a node; a conversation belongs to the nodes of
all its beginnings, from the root, which has no turns. Serving or training on a trie reads
a shared beginning once, and ``saved_tokens`` says how much that saves.

Beginnings are compared by chained digests. Most conversations share only their first few
turns, so every beginning is first counted in a count-min sketch of fixed size. Its
estimates are never too low: an estimate of one proves that a beginning belongs to one
conversation. So do all longer ones, and that tail of the conversation becomes nodes on the
spot. Only beginnings that may be shared are shuffled and grouped. On a corpus that
outgrows the sketch more of them are, with the same result.

The smallest conversation of a node owns it. An owner keeps owning along its own turns, so
the nodes of one owner are the last turns of its path, and a single number says where they
start. Sums over the subtree of a node are therefore sums over its conversations, each
adding what it owns below the node; no level of the trie waits for another.

Turns are taken in order of ``turn`` (null first), then of role and of the text's digest. A null
role or text is empty. Rows without conv_id are left out. Repeated turns are turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from trailmark.session import shared_root

# The sketch has two rows of counters under different hashes. A counter is a byte that stays at two.
SKETCH_ROWS = 2
# A row has twice as many counters as there are beginnings, but not more than this.
MOST_SLOTS = 1 << 24
PIECE = 1 << 16

PATH = "conv_id long, depth long, prefix binary, before long, size long, ends boolean"
ROOT = bytes(16)


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every beginning of each conversation, with the length of its last turn's text and of those before."""
    columns = [field.split()[0] for field in PATH.split(", ")]
    held = None  # the latest beginning, until it is known whether the conversation ends with it
    for batch in batches:
        rows = []
        for conv, key, size in zip(batch["conv_id"].tolist(), batch["key"], batch["size"].tolist()):
            if held is None or held[0] != conv:
                if held:
                    rows.append((*held, True))
                held = (conv, 0, ROOT, 0, 0)
            if key is not None:
                rows.append((*held, False))
                _, depth, prefix, before, last = held
                held = (conv, depth + 1, xxh3_128_digest(prefix + key), before + last, size)
        yield pd.DataFrame(rows, columns=columns)
    if held:
        yield pd.DataFrame([(*held, True)], columns=columns)


def _slots(prefixes: pd.Series, slots: int) -> np.ndarray:
    """The counter of each beginning (column) in each row of the sketch."""
    halves = np.frombuffer(b"".join(prefixes), np.uint64).reshape(-1, SKETCH_ROWS)
    return (halves.T % np.uint64(slots)).astype(np.int64) + np.arange(SKETCH_ROWS)[:, None] * slots


def sketch_prefixes(paths: DataFrame, slots: int) -> np.ndarray:
    """Count-min sketch of all beginnings: how many conversations, two at most, fell on each counter."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SKETCH_ROWS * slots, np.uint8)
        for batch in batches:
            for row in _slots(batch["prefix"], slots):
                at, n = np.unique(row, return_counts=True)
                counts[at] = np.minimum(counts[at] + np.minimum(n, 2), 2)
        for i in range(0, len(counts), PIECE):
            if (piece := counts[i : i + PIECE]).any():
                yield pd.DataFrame({"piece": [i], "counts": [piece.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch["piece"].tolist(), batch["counts"]):
                new = np.frombuffer(counts, np.uint8)
                sums[piece] = np.minimum(sums[piece] + new, 2) if piece in sums else new
        yield pd.DataFrame({"piece": list(sums), "counts": [c.astype(np.uint8).tobytes() for c in sums.values()]})

    kind = "piece long, counts binary"
    whole = np.zeros(SKETCH_ROWS * slots, np.uint8)
    for r in paths.select("prefix").mapInPandas(count, kind).repartition("piece").mapInPandas(add, kind).collect():
        whole[r.piece : r.piece + PIECE] = np.frombuffer(r.counts, np.uint8)
    return whole


def _screened(paths: DataFrame, slots: int) -> DataFrame:
    """The paths with ``alone_from``: the depth from which on the sketch proves the conversation alone, or -1 so far."""
    sketch = paths.sparkSession.sparkContext.broadcast(sketch_prefixes(paths, slots))

    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, alone_from = None, None
        for batch in batches:
            single = (sketch.value[_slots(batch["prefix"], slots)].min(axis=0) == 1).tolist()
            alone = []
            for i, (this, depth) in enumerate(zip(batch["conv_id"].tolist(), batch["depth"].tolist())):
                if this != conv:
                    conv, alone_from = this, None
                if alone_from is None and single[i]:
                    alone_from = depth
                alone.append(-1 if alone_from is None else alone_from)
            yield batch.assign(alone_from=alone)

    return paths.mapInPandas(screen, f"{PATH}, alone_from long")


def _end_digests(ends: DataFrame) -> DataFrame:
    """(prefix, ends_sha256): the digest of the ids, in order, of the conversations that end at a node."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prefix, made = None, sha256()
        for batch in batches:
            rows = []
            for this, conv in zip(batch["prefix"], batch["conv_id"].tolist()):
                if this != prefix:
                    if prefix is not None:
                        rows.append((prefix, made.hexdigest()))
                    prefix, made = this, sha256(str(conv).encode())
                else:
                    made.update(f",{conv}".encode())
            yield pd.DataFrame(rows, columns=["prefix", "ends_sha256"])
        if prefix is not None:
            yield pd.DataFrame([(prefix, made.hexdigest())], columns=["prefix", "ends_sha256"])

    ordered = ends.select("prefix", "conv_id").repartition("prefix").sortWithinPartitions("prefix", "conv_id")
    return ordered.mapInPandas(digest, "prefix binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame, most_slots: int = MOST_SLOTS) -> DataFrame:
    """Every node of the trie over the conversations named in ``conversations`` or ``turns``.

    conv_id is the node's smallest conversation and, with depth, its key. parent_conv_id is the
    parent's conv_id, n_convs the number of conversations, n_children that of nodes right below
    and n_leaves that of childless nodes in the subtree. saved_tokens adds up, over the subtree,
    the characters of each node's last text times its conversations but one. ends_sha256 is the
    digest of the comma-joined ids of the conversations that have no further turn.
    """
    shared_root(turns.sparkSession)
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    key = F.concat(F.unhex(F.md5(text)), F.encode(role, "utf-8"))
    thin = turns.select(F.col("conv_id").cast("long"), "turn", role.alias("role"), key.alias("key"), F.char_length(text).cast("long").alias("size"))
    named = conversations.select(F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("size"))
    rows = thin.unionByName(named, allowMissingColumns=True).filter("conv_id is not null")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "key").select("conv_id", "key", "size")
    paths = ordered.mapInPandas(_paths, PATH).checkpoint()
    paths = _screened(paths, min(1 << (2 * paths.count()).bit_length(), most_slots)).checkpoint()

    shared = paths.filter("alone_from < 0")
    ends = shared.filter("ends")
    n_ends = ends.groupBy("prefix").agg(F.count("*").alias("n_ends"))
    members = shared.groupBy("prefix", "depth").agg(F.min(F.struct("conv_id", "before")).alias("owner"), F.count("*").alias("n_convs"))
    nodes = members.join(n_ends, "prefix", "left").selectExpr("prefix", "depth", "owner.*", "n_convs", "n_convs <=> n_ends childless").checkpoint()

    # One row for each conversation: the depth at which its shared part is over and the text's length up to there, then
    # the same for the part of its path that others own.
    over = paths.filter("depth = alone_from or (ends and alone_from < 0)").selectExpr(
        "conv_id", "alone_from >= 0 has_tail", "if(alone_from < 0, depth + 1, depth) over", "if(alone_from < 0, before + size, before) over_before"
    )
    owned = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "before")).alias("first"), F.max("childless").alias("childless"))
    owners = over.join(owned, "conv_id", "left").selectExpr(
        "conv_id",
        "coalesce(first.depth, over) owns_from",
        "coalesce(first.before, over_before) owns_before",
        "if(has_tail, over, over - 1) deepest",
        "int(has_tail or coalesce(childless, false)) leaves",
    )
    steps = shared.select("conv_id", "prefix", "depth", "before").join(owners, "conv_id")
    sums = steps.groupBy("prefix").agg(
        F.count_if(F.expr("owns_from <= depth + 1 and depth < deepest")).alias("n_children"),
        F.sum("leaves").alias("n_leaves"),
        F.sum(F.expr("if(depth < owns_from, owns_before - before, 0)")).alias("saved_tokens"),
    )
    # The first node that a conversation owns hangs below a node of another one, all others below its own.
    first = steps.filter("depth + 1 = owns_from and depth < deepest").selectExpr("conv_id", "owns_from depth", "prefix")
    parents = first.join(nodes.selectExpr("prefix", "conv_id parent"), "prefix").drop("prefix")

    nothing = sha256().hexdigest()
    below = nodes.join(sums, "prefix").join(_end_digests(ends), "prefix", "left")
    columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    grouped = below.select(*columns, F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
    alone = paths.filter("alone_from >= 0").selectExpr(
        "conv_id", "depth", "1L n_convs", "if(ends, 0L, 1L) n_children", "1L n_leaves", "0L saved_tokens", f"if(ends, sha2(string(conv_id), 256), '{nothing}') ends_sha256", "depth = alone_from head"
    )
    own = F.expr("if(depth = 0, null, conv_id)")
    heads = grouped.unionAll(alone.filter("head").drop("head")).join(parents, ["conv_id", "depth"], "left")
    every = heads.withColumn("parent_conv_id", F.coalesce("parent", own)).drop("parent").unionByName(alone.filter("not head").drop("head").withColumn("parent_conv_id", own))
    return every.select("conv_id", "depth", "parent_conv_id", *columns[2:], "ends_sha256")
