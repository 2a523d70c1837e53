"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A text is the set of its word shingles. Texts with equal sets are one node. A
node's signature has one byte for each of ``chunks * chunk_size`` minimum
hashes; the share of bytes in which two signatures differ estimates how far the
sets are apart. The signature is split into chunks. If two signatures differ in
fewer than ``chunks * (errors + 1)`` bytes, some chunk holds ``errors``
differences at most, so with every choice of ``errors`` bytes of a chunk masked
the two share a key. Sharing a key makes a pair a candidate only: whether it is
linked is decided on the full sets.

Nodes with a common key form a bucket, which may be huge, so its pairs are never
listed. All members are compared with one centre, the member with the most copies
and companions, and those linked to it need no links among themselves. Links
between members that are still apart are found by their prefixes: the shingles
of every member are put in one order, first those that the centre lacks, and two
sets as alike as asked must share one of their first few, early enough. Members
of a group differ from its centre in shingles of their own, so few pairs do.

Null, empty and blank texts have no shingles and are linked with nothing. A text
shorter than a shingle is one shingle. Rows without doc_id take part, but never
name a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from trailmark.llm.components import connected_components
from trailmark.llm.texts import read_table, spaced_words, text_struct
from trailmark.session import shared_root


@dataclass(frozen=True)
class Likeness:
    """Texts are linked if their sets of ``shingle``-word shingles have ``percent`` of all their shingles in common."""

    shingle: int = 5
    percent: int = 80
    chunks: int = 12
    chunk_size: int = 6
    errors: int = 1

    def shingles(self, text: str | None) -> np.ndarray:
        """The text's set of shingles, as sorted 64-bit hashes."""
        words = spaced_words(text.lower() if text and text.isascii() else text)
        if text and not text.isascii():
            words = [w.lower() for w in words]  # lower-cases A-Z only
        if not words:
            return np.empty(0, np.uint64)
        hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        n = min(self.shingle, len(words))
        value = np.full(len(words) - n + 1, n, np.uint64)
        for i in range(n):
            value = (value ^ (value >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashed[i : len(hashed) - n + 1 + i]
        return np.unique(value ^ (value >> np.uint64(29)))

    def signature(self, shingles: np.ndarray) -> bytes:
        rng = np.random.default_rng(1)
        size = self.chunks * self.chunk_size
        factor = rng.integers(0, 1 << 32, (size, 1), np.uint32) | np.uint32(1)
        plus = rng.integers(0, 1 << 32, (size, 1), np.uint32)
        low = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(size, 0xFFFFFFFF, np.uint32)
        for i in range(0, len(low), 4096):
            np.minimum(least, ((low[i : i + 4096] ^ plus) * factor).min(axis=1), out=least)
        return (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes()

    def fingerprint(self, text: str | None) -> tuple[int, bytes | None, bytes | None]:
        """Size, identity and signature of the text's set."""
        found = self.shingles(text)
        return (len(found), xxh3_128_digest(found.tobytes()), self.signature(found)) if len(found) else (0, None, None)

    def keys(self, signatures: pd.Series) -> Iterator[np.ndarray]:
        """For each signature the keys of all chunks with each choice of ``errors`` bytes masked."""
        masks = [[i not in gone for i in range(self.chunk_size)] for gone in combinations(range(self.chunk_size), self.errors)]
        masks = np.array(masks, np.uint8) * np.uint8(255)
        which = np.arange(self.chunks * len(masks), dtype=np.uint16).reshape(self.chunks, -1, 1)
        for s in signatures:
            kept = np.frombuffer(s, np.uint8).reshape(self.chunks, 1, -1) & masks
            named = np.concatenate([which.view(np.uint8), kept], axis=2)
            yield np.array([xxh3_64_intdigest(k.tobytes()) for k in named.reshape(-1, named.shape[2])], np.uint64).view(np.int64)


def _masked_keys(like: Likeness) -> Column:
    @F.pandas_udf("array<long>")
    def keys(signatures: pd.Series) -> pd.Series:
        return pd.Series(list(like.keys(signatures)), dtype=object)

    return keys("signature")


def _compared(like: Likeness) -> Column:
    """Whether a text is linked to a centre, the size of its set, and the first shingles in the centre's order.

    A set that shares none of these with another one, in the same order, is not linked to it.
    """

    @F.pandas_udf("linked boolean, size long, prefix array<long>")
    def compare(texts: pd.Series, centres: pd.Series) -> pd.DataFrame:
        rows, of, centre = [], None, None
        for text, other in zip(texts, centres, strict=True):
            if other != of:
                of, centre = other, like.shingles(other)
            mine = like.shingles(text)
            common = np.isin(mine, centre, assume_unique=True)
            both, size = int(common.sum()), len(mine)
            prefix = np.concatenate([mine[~common], mine[common]])[: size - -(-like.percent * size // 100) + 1]
            rows.append((100 * both >= like.percent * (size + len(centre) - both), size, prefix.view(np.int64)))
        return pd.DataFrame(rows, columns=["linked", "size", "prefix"])

    return compare("text", "centre_text")


def _stars(nodes: DataFrame, like: Likeness) -> DataFrame:
    """(node, centre) for the centre of every bucket that a node is in."""
    # Smaller sets are linked only if they are equal.
    keyed = nodes.filter(F.col("n_shingles") * (100 - like.percent) >= like.percent).select(F.explode(_masked_keys(like)).alias("key"), "node", "copies")
    shared = keyed.join(keyed.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1"), "key").checkpoint()
    companions = shared.groupBy("node").agg(F.sum("members").alias("companions"))
    ranked = shared.join(companions, "node").select("key", "node", F.struct("copies", "companions", (-F.col("node")).alias("minus")).alias("rank"))
    centres = ranked.groupBy("key").agg((-F.max("rank")["minus"]).alias("centre"))
    return ranked.join(centres, "key").filter("node <> centre").select("node", "centre").distinct().checkpoint()


def _links(nodes: DataFrame, texts: DataFrame, like: Likeness) -> DataFrame:
    """Links (a, b) that connect every two nodes which a chain of linked texts connects."""
    stars = _stars(nodes, like)
    needed = stars.select("node").unionAll(stars.select("centre")).distinct()
    node_text = nodes.join(needed, "node").select("node", "doc_id", "text_key").join(texts, ["doc_id", "text_key"]).select("node", "text").checkpoint()
    centre_text = node_text.select(F.col("node").alias("centre"), F.col("text").alias("centre_text"))

    def compare(pairs: DataFrame) -> DataFrame:
        both = pairs.join(node_text, "node").join(centre_text, "centre").sortWithinPartitions("centre")
        return both.select("node", "centre", _compared(like).alias("is")).select("node", "centre", "is.*").checkpoint()

    def linked(compared: DataFrame) -> DataFrame:
        return compared.filter("linked").select(F.col("node").alias("a"), F.col("centre").alias("b"))

    compared = compare(stars)
    roots = connected_components(linked(compared))
    rooted = compared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parted = rooted.groupBy("centre").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("centre")
    first = rooted.join(parted, "centre").select("centre", "node", "root", "size", F.posexplode("prefix").alias("at", "shingle"))
    other = first.select("centre", "shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "root", "size", "at")))
    # All that two sets can share once the first common shingle is known.
    enough = f"{100 + like.percent} * least(size - at, other_size - other_at) >= {like.percent} * (size + other_size)"
    rest = first.join(other, ["centre", "shingle"]).filter(f"root < other_root and {enough}").select("node", F.col("other_node").alias("centre")).distinct()
    return linked(compared).unionAll(linked(compare(rest)))


def near_copy_groups(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """For each row of ``docs`` its doc_id, n_shingles, component_id and text_key.

    component_id is the smallest doc_id that a chain of links reaches.
    """
    shared_root(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    prints = texts.select("doc_id", "text_key", text_struct(like.fingerprint, "n_shingles long, identity binary, signature binary").alias("p")).select("doc_id", "text_key", "p.*").checkpoint()
    nodes = (
        prints.filter("n_shingles > 0")
        .groupBy("identity")
        .agg(F.count("*").alias("copies"), F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))).alias("of"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
        .select(F.monotonically_increasing_id().alias("node"), "identity", "copies", "of.*", "n_shingles", "signature")
        .checkpoint()
    )
    roots = connected_components(_links(nodes, texts, like))
    rooted = nodes.select("node", "identity", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("identity", "component_id")
    return prints.join(named, "identity", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key")


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document, for three-word shingles and a likeness of 85 percent."""
    groups = near_copy_groups(read_table(spark, tables_dir, "documents"), Likeness(shingle=3, percent=85))
    return groups.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: of each group of near copies the document with the smallest id."""
    groups = near_copy_groups(docs)
    copies = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
