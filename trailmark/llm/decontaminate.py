"""Finding benchmark passages in training texts by greedy string tiling.

A document leaks a benchmark item when enough of the item's words are covered
by runs that both share, whatever the order of the runs, so a passage whose
sentences were rearranged is still found. Runs shorter than ``min_match`` words
do not count. Case and punctuation are ignored.

The benchmark is the stated query set: it is read in blocks of bounded size,
each block's index goes to every task, and every document is compared with every
block. Null and empty texts leak nothing; items with fewer than ``min_match``
words cannot be told from chance and are never reported.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.texts import free_name, plain_words, read_table, text_value

MIN_MATCH = 5
COVERAGE = 0.5
BLOCK_CHARS = 20_000_000
LEAKS = "array<struct<item_id: long, coverage: double, tiles: array<struct<doc_word: int, item_word: int, n_words: int>>>>"

_BASE, _MOD = 1_000_003, (1 << 61) - 1


def _runs(tokens: Sequence[int], free: list[bool], length: int) -> Iterator[tuple[int, int]]:
    """Karp-Rabin hashes of all runs of ``length`` unmarked tokens, each with its place."""
    out, value, since = pow(_BASE, length, _MOD), 0, 0
    for i, token in enumerate(tokens):
        if not free[i]:
            value = since = 0
            continue
        value, since = (value * _BASE + token) % _MOD, since + 1
        if since > length:
            value = (value - tokens[i - length] * out) % _MOD
        if since >= length:
            yield value, i - length + 1


def tile(text: Sequence[int], item: Sequence[int], min_match: int = MIN_MATCH) -> list[tuple[int, int, int]]:
    """Greedy string tiling: the longest unmarked common runs are marked first, until none has ``min_match`` tokens.

    Returns (place in text, place in item, length). Tokens are positive numbers, 0 matches nothing.
    """
    free_text, free_item, tiles = [t > 0 for t in text], [t > 0 for t in item], []

    def common(length: int) -> bool:
        """Whether some unmarked run of the text is one of the item."""
        runs = {value for value, _ in _runs(item, free_item, length)}
        return any(value in runs for value, _ in _runs(text, free_text, length))

    longest = min(len(text), len(item))
    while longest >= min_match:
        low, high = min_match, longest
        while low <= high:  # a common run has common runs of every smaller length
            middle = (low + high) // 2
            if common(middle):
                low = middle + 1
            else:
                high = middle - 1
        longest = high
        if longest < min_match:
            break
        places = defaultdict(list)
        for value, i in reversed([*_runs(item, free_item, longest)]):
            places[value].append(i)
        for value, t in [*_runs(text, free_text, longest)]:
            # All marked runs are at least as long, so one that overlaps covers the first or last token.
            while (at := places.get(value)) and free_text[t] and free_text[t + longest - 1]:
                i = at.pop()  # a run that is partly marked will never be free again
                if free_item[i] and free_item[i + longest - 1] and text[t : t + longest] == item[i : i + longest]:
                    tiles.append((t, i, longest))
                    free_text[t : t + longest] = free_item[i : i + longest] = [False] * longest
        longest -= 1
    return tiles


class BenchmarkIndex:
    """Word numbers of a block of benchmark items and the items that hold each run of ``min_match`` words."""

    def __init__(self, items: list[tuple[int, str]], min_match: int = MIN_MATCH):
        self.min_match = min_match
        self.numbers: dict[bytes, int] = {}
        self.items: list[tuple[int, list[int]]] = []
        self.seeds: dict[tuple[int, ...], set[int]] = defaultdict(set)
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text)]
            for i in range(len(words) - min_match + 1):
                self.seeds[tuple(words[i : i + min_match])].add(len(self.items))
            self.items.append((item_id, words))

    def leaks(self, text: str | None, least: float) -> list[tuple]:
        size, number = self.min_match, self.numbers.get
        words = [number(w, 0) for w in plain_words(text)]
        shared = defaultdict(set)  # item: the document's words that lie in seeds shared with it
        known = 0
        for i, word in enumerate(words):
            known = known + 1 if word else 0
            if known >= size:
                for item in self.seeds.get(tuple(words[i - size + 1 : i + 1]), ()):
                    shared[item].update(range(i - size + 1, i + 1))
        found = []
        for item, places in shared.items():
            item_id, wanted = self.items[item]
            if len(places) < least * len(wanted):
                continue
            # Only these words can be in a tile. A 0 between them keeps separate stretches apart.
            at, stretch = [], []
            for place in sorted(places):
                if at and place != at[-1] + 1:
                    at.append(-1)
                    stretch.append(0)
                at.append(place)
                stretch.append(words[place])
            tiles = tile(stretch, wanted, size)
            covered = sum(n for _, _, n in tiles) / len(wanted)
            if covered >= least:
                found.append((item_id, covered, [(at[t], i, n) for t, i, n in sorted(tiles)]))
        return sorted(found, key=lambda f: (f[0] is None, f[0] or 0))


def leak_finders(benchmark: DataFrame, min_match: int = MIN_MATCH, coverage: float = COVERAGE, block_chars: int = BLOCK_CHARS) -> list[Column]:
    """For each block of the benchmark, an expression over ``text`` that gives the items it leaks.

    Each block is gathered on its own and holds about ``block_chars`` characters.
    """
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(total / block_chars)
    finders = []
    for block in range(blocks):
        mine = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = [(r.item_id, r.text) for r in mine.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator() if r.text]
        index = benchmark.sparkSession.sparkContext.broadcast(BenchmarkIndex(sorted(items, key=str), min_match))
        finders.append(text_value(lambda text, index=index: index.value.leaks(text, coverage), LEAKS))
    return finders


def find_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row for each document and benchmark item that it leaks, with the share of the item covered and its tiles."""
    parts = [
        docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")
        for leaks in leak_finders(benchmark, **options)
    ]
    empty = docs.sparkSession.createDataFrame([], f"doc_id long, leaks {LEAKS}").select("doc_id", F.explode("leaks").alias("leak"))
    return reduce(DataFrame.union, parts or [empty.select("doc_id", "leak.*")])


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents that leak no benchmark item."""
    leaked = free_name(docs, "leaked")
    for leaks in leak_finders(read_table(spark, tables_dir, "benchmark")):
        docs = docs.withColumn(leaked, leaks).filter(F.size(leaked) == 0).drop(leaked)
    return docs
