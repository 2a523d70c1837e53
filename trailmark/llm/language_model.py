"""Scoring texts with a two-word language model kept in a compact trie.

The first level holds the words of the training texts, by their hashes, with
their counts. The second level holds, below each word, all words that came
before it, with how often they did in one byte. Each level is an Elias-Fano
sequence: the rising pointers from parents to children are a string of bits, one
for each parent and child, and a child is stored only by 32 bits relative to its
parent, in rising order. A look-up is a search for these bits among the parent's
children.

The trie is divided into pieces by word, and no process ever holds more than one.
Texts are read in chunks. Each chunk asks every piece once for the words and
pairs it holds, and its texts are scored where the answers meet. The pairs of
very common words are spread over all pieces.

The probability of a word after another is a weighted mean of how often it came
there and how frequent it is at all; words that were never seen share a half
count. After an unseen word only the frequency counts, so the probabilities of all
words add up to one after any word. Null and empty texts consist of the end mark only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from trailmark.llm.texts import read_table

START, END = xxh3_64_intdigest(b" "), xxh3_64_intdigest(b"")  # no word is hashed to these
PAIR_WEIGHT = 0.6
# Counts of pairs are exact up to the first number, and beyond it within half a step of their logarithm.
EXACT, STEP = 96, 0.12
PIECE_CHARS = 16 << 20
CHUNK_TOKENS = 2_000_000
TEXTS_AT_ONCE = 500
SAMPLE = 1000  # texts in which very common words are looked for


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words of all texts, each followed by an end mark; the word before each; and where each text begins."""
    words, begins = [], []
    for text in texts:
        begins.append(len(words))
        words += (text or "").encode().lower().split()
        words.append(b"")
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    before = np.roll(hashed, 1)
    before[begins] = START
    return hashed, before, np.array(begins, dtype=np.int64)


def child_pointers(children: np.ndarray) -> bytes:
    """The number of children of each parent in unary: a 0 for each child, then a 1."""
    bits = np.zeros(int(children.sum()) + len(children), np.uint8)
    bits[np.cumsum(children) + np.arange(len(children))] = 1
    return np.packbits(bits).tobytes()


def first_children(pointers: bytes, parents: int) -> np.ndarray:
    """Place of each parent's first child, and the number of all children."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(pointers, np.uint8)))[:parents] - np.arange(parents)
    return np.concatenate([[0], ends]).astype(np.uint32)


def successor(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of the first value in [low, high) that is not below the one wanted, or high: rising values, many searches at once."""
    low, high = low.astype(np.int64), high.astype(np.int64)
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        below = values[middle] < wanted[active]
        low[active[below]] = middle[below] + 1
        high[active[~below]] = middle[~below]
        active = active[low[active] < high[active]]
    return low


PARTS = "piece long, chunk long, doc_id string, tokens binary, words binary, counts binary, children binary, before binary, pairs binary, totals binary"


def _packed(numbers: np.ndarray, kind: type) -> bytes:
    """First the lowest byte of every number, then the next: the high bytes are nearly all 0 and shrink to nothing when shuffled."""
    return numbers.astype(kind).view(np.uint8).reshape(len(numbers), -1).T.tobytes() if len(numbers) else b""


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    """The packed numbers of all rows."""
    size = np.dtype(kind).itemsize
    return np.frombuffer(b"".join(np.frombuffer(x, np.uint8).reshape(size, -1).T.tobytes() for x in column), kind)


def _rows(rows: list[dict]) -> pd.DataFrame:
    """``rows`` with all columns of PARTS."""
    blank = {f.split()[0]: None if " string" in f else b"" for f in PARTS.split(", ")}
    return pd.DataFrame([blank | r for r in rows], columns=list(blank))


def deal(word: np.ndarray, before: np.ndarray, pieces: int, common: np.ndarray) -> tuple[list[dict], np.ndarray]:
    """The distinct words and pairs of a chunk for each piece, with their counts; and each token's pair, numbered through all pieces."""
    words, at, counts = np.unique(word, return_inverse=True, return_counts=True)
    pair, number, n = np.unique(at.astype(np.uint64) << np.uint64(32) | before >> np.uint64(32), return_inverse=True, return_counts=True)
    of, before = (pair >> np.uint64(32)).astype(np.int64), pair.astype(np.uint32)
    home = (words & np.uint64(pieces - 1)).astype(np.int64)
    place = np.where(np.isin(words, common)[of], (home[of] + before) % pieces, home[of])
    order, own_order = np.argsort(place, kind="stable"), np.argsort(home, kind="stable")
    cuts, own_cuts = (np.searchsorted(x, np.arange(pieces + 1)) for x in (place[order], home[own_order]))
    parts = []
    for piece in range(pieces):
        mine = order[cuts[piece] : cuts[piece + 1]]
        here = np.union1d(own_order[own_cuts[piece] : own_cuts[piece + 1]], of[mine])
        parts.append({
            "piece": piece,
            "words": _packed(words[here], np.uint64),
            "counts": _packed(np.where(home[here] == piece, counts[here], 0), np.uint32),
            "children": _packed(np.bincount(np.searchsorted(here, of[mine]), minlength=len(here)), np.uint32),
            "before": _packed(before[mine], np.uint32),
            "pairs": _packed(n[mine], np.uint32),
        })
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    return parts, rank[number]


def _chunks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, words, words before and beginnings of so many texts that they have ``size`` tokens."""
    ids, parts, held = [], [], 0
    for batch in batches:
        for i in range(0, len(batch), TEXTS_AT_ONCE):
            some = batch[i : i + TEXTS_AT_ONCE]
            word, before, begins = tokens(list(some["text"]))
            ids += list(some["doc_id"])
            parts.append((word, before, begins + held))
            held += len(word)
            if held >= size:
                yield ids, *map(np.concatenate, zip(*parts, strict=True))
                ids, parts, held = [], [], 0
    if ids:
        yield ids, *map(np.concatenate, zip(*parts, strict=True))


def quantised(n: np.ndarray) -> np.ndarray:
    """Counts as one byte each: the count itself up to ``EXACT``, then even steps of its logarithm. 0 is never."""
    steps = EXACT + np.round(np.log(np.maximum(n, EXACT) / EXACT) / STEP)
    return np.where(n <= EXACT, n, np.minimum(steps, 255)).astype(np.uint8)


def restored(codes: np.ndarray) -> np.ndarray:
    """The counts that the bytes stand for."""
    return np.where(codes <= EXACT, codes, EXACT * np.exp((codes.astype(float) - EXACT) * STEP))


class Trie:
    """The words and pairs of one piece, from the counts of all chunks."""

    def __init__(self, rows: pd.DataFrame):
        words, at = np.unique(_joined(rows["words"], np.uint64), return_inverse=True)
        self.counts = np.bincount(at, _joined(rows["counts"], np.uint32), len(words)).astype(np.int64)
        of = np.repeat(at, _joined(rows["children"], np.uint32)).astype(np.uint64)
        pairs, same = np.unique(of << np.uint64(32) | _joined(rows["before"], np.uint32), return_inverse=True)
        n = np.bincount(same, _joined(rows["pairs"], np.uint32), len(pairs))
        self.codes = quantised(n)
        self.bits = min(len(words).bit_length(), 32)
        self.word_low, self.pair_low = self.low(words), pairs.astype(np.uint32)
        self.word_pointers = child_pointers(np.bincount(self.bucket(words), minlength=1 << self.bits))
        self.pair_pointers = child_pointers(np.bincount((pairs >> np.uint64(32)).astype(np.int64), minlength=len(words)))

    def bucket(self, words: np.ndarray) -> np.ndarray:
        """The parents of the first level: the leading bits of the hash."""
        return (words >> np.uint64(32) >> np.uint64(32 - self.bits)).astype(np.int64)

    def low(self, words: np.ndarray) -> np.ndarray:
        return (words >> np.uint64(32 - self.bits)).astype(np.uint32)

    def look_up(self, words: np.ndarray, children: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of ``words``, and the bytes of their pairs with ``before``, of which each word has as many as ``children`` says."""

        def find(values: np.ndarray, starts: np.ndarray, parents: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            end = starts[parents + 1]
            at = successor(values, starts[parents], end, wanted)
            hit = at < end
            hit[hit] = values[at[hit]] == wanted[hit]
            return hit, at

        known, at = find(self.word_low, first_children(self.word_pointers, 1 << self.bits), self.bucket(words), self.low(words))
        counts, codes = np.zeros(len(words), np.int64), np.zeros(len(before), np.uint8)
        counts[known] = self.counts[at[known]]
        asked = np.flatnonzero(np.repeat(known, children))
        hit, found = find(self.pair_low, first_children(self.pair_pointers, len(self.counts)), np.repeat(at, children)[asked], before[asked])
        codes[asked[hit]] = self.codes[found[hit]]
        return counts, codes


def answer(rows: pd.DataFrame, common: np.ndarray) -> pd.DataFrame:
    """What a piece has for each chunk that asks. Texts, which are in no piece, go on to their chunk.

    Answers name only the ``common`` words, which have to be found again; the others are 0.
    """
    if rows["piece"].iloc[0] < 0:
        return rows
    trie = Trie(rows[rows["chunk"] < 0])
    asking = rows[rows["chunk"] >= 0]
    # All chunks are looked up at once.
    words, children, before = (_joined(asking[c], kind) for c, kind in (("words", np.uint64), ("children", np.uint32), ("before", np.uint32)))
    counts, codes = trie.look_up(words, children, before)
    names = np.where(np.isin(words, common), words, np.uint64(0))
    totals = _packed(np.array([np.count_nonzero(trie.counts), trie.counts.sum()]), np.int64)
    out, word, pair = [], 0, 0
    for r in asking.itertuples():
        next_word, next_pair = word + len(r.words) // 8, pair + len(r.before) // 4
        out.append({"piece": r.piece, "chunk": r.chunk, "words": _packed(names[word:next_word], np.uint64), "children": r.children, "counts": _packed(counts[word:next_word], np.int64), "pairs": codes[pair:next_pair].tobytes(), "totals": totals})
        word, pair = next_word, next_pair
    return _rows(out)


SCORES = "doc_id string, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_chunk(rows: pd.DataFrame) -> pd.DataFrame:
    """Scores of a chunk's texts from the answers of all pieces."""
    texts, answers = rows[rows["piece"] < 0], rows[rows["piece"] >= 0].sort_values("piece")
    distinct, total = _joined(answers["totals"], np.int64).reshape(-1, 2).T
    # A common word is in many pieces, and its count in one of them.
    names, counts = _joined(answers["words"], np.uint64), _joined(answers["counts"], np.int64).copy()
    common, at = np.unique(names[names > 0], return_inverse=True)
    sums = np.bincount(at, counts[names > 0]).astype(np.int64)
    counts[names > 0] = sums[at]
    n = restored(_joined(answers["pairs"], np.uint8))
    number = _joined(texts["tokens"], np.uint32)
    lengths = texts["tokens"].map(len).to_numpy() // 4
    begins = np.cumsum(lengths) - lengths
    count = np.repeat(counts, _joined(answers["children"], np.uint32))[number]
    before = np.roll(count, 1)
    before[begins] = sums[np.searchsorted(common, np.uint64(END))]  # every text has one end mark, so this is how often a text begins
    alone = (count + 0.5) / (total.sum() + 0.5 * (distinct.sum() + 1))
    # After a word that was never seen nothing is known but how frequent words are.
    weight = np.where(before > 0, PAIR_WEIGHT, 0)
    after = weight * n[number] / np.maximum(before, 1) + (1 - weight) * alone
    return pd.DataFrame({
        "doc_id": texts["doc_id"].to_numpy(),
        "n_tokens": lengths,
        "n_known": np.add.reduceat((count > 0).astype(np.int64), begins),
        "train_tokens": total.sum(),
        "base_score": np.add.reduceat(np.log10(alone), begins),
        "score": np.add.reduceat(np.log10(after), begins),
    })


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """doc_id and scores of every row in ``docs``, by a model of the texts in ``training``."""
    both = docs.select("text").unionAll(training.select("text"))
    chars, texts = both.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)), F.count("*")).first()
    pieces = 1 << (chars // PIECE_CHARS).bit_length()
    # The sample only says which words to spread; no count comes from it.
    sample = both.sample(min(1.0, SAMPLE / max(texts, 1)), 1).select(F.substring("text", 1, 10_000).alias("text")).collect()
    seen = tokens([r["text"] for r in sample])[0].tolist() if sample else []
    common = np.array([END, *(w for w, n in Counter(seen).items() if w != END and 4 * n * pieces > len(seen))], np.uint64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, word, before, _ in _chunks(batches, CHUNK_TOKENS):
            yield _rows([part | {"chunk": -1} for part in deal(word, before, pieces, common)[0]])

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for i, (ids, word, before, begins) in enumerate(_chunks(batches, CHUNK_TOKENS)):
            chunk = (TaskContext.get().partitionId() << 32) + i
            parts, number = deal(word, before, pieces, common)
            yield _rows([part | {"chunk": chunk, "counts": b"", "pairs": b""} for part in parts])
            ends = [*begins[1:], len(word)]
            yield _rows([{"piece": -1 - chunk, "chunk": chunk, "doc_id": d, "tokens": _packed(number[a:b], np.uint32)} for d, a, b in zip(ids, begins, ends, strict=True)])

    named = [df.select(F.col("doc_id").cast("string"), "text") for df in (training, docs)]
    parts = named[0].mapInPandas(count, PARTS).unionAll(named[1].mapInPandas(ask, PARTS))
    scored = parts.groupBy("piece").applyInPandas(lambda rows: answer(rows, common), PARTS).groupBy("chunk").applyInPandas(score_chunk, SCORES)
    return scored.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def text_likelihood_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, by a model of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = score_texts(docs, docs.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
