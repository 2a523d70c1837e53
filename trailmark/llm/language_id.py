"""Language of a text, by cross-parsing it against labelled text of every language.

A suffix automaton accepts every substring of a language's labelled text. A text is
read from the left: a phrase goes on as long as the automaton accepts it, then the next
one begins. Text in the automaton's own language needs few, long phrases. Their number
is normalised by the logarithm of the labelled text's length, since more text offers
longer matches, and the language with the fewest normalised phrases wins. On a tie the
first by name does.

Words are compared without case, digits and ASCII punctuation. Long texts are read in
pieces, each of which starts a phrase, so that many pieces can be read side by side.

A text that is null or has no letter, and any text when nothing was labelled, is of
language ``und`` with a score of 0. Labels that are null teach nothing.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.texts import free_name, read_table

UNKNOWN = "und"
PIECE = 512
# Labelled bytes that a language is learned from, and the texts that they are drawn from.
LEARNED_BYTES = 32_768
LEARNED_TEXTS = 400
PASSAGE = 256

_LETTER = re.compile(r"[^\W\d_]")
_SPACED = bytes(c if c >= 0x80 or 0x61 <= c <= 0x7A else 0x20 for c in range(256))


def letters_only(text: str | None) -> bytes:
    """The lower-cased words of a text, with one space between; empty if it has no letter."""
    if not text or not _LETTER.search(text):
        return b""
    return b" ".join(text.lower().encode().translate(_SPACED).split())


class SuffixAutomaton:
    """Accepts the substrings of ``text``. ``moves`` is the table that texts are read with.

    ``moves[state + symbols[byte]]`` is the next state. It is negative where no substring
    goes on with that byte and a new phrase starts there.
    """

    def __init__(self, text: bytes):
        edges, link, length, last = [{}], [-1], [0], 0
        for byte in text:
            new = len(edges)
            edges.append({})
            length.append(length[last] + 1)
            link.append(0)
            at, last = last, new
            while at >= 0 and byte not in edges[at]:
                edges[at][byte] = new
                at = link[at]
            if at < 0:
                continue
            old = edges[at][byte]
            if length[old] > length[at] + 1:
                # The shorter substrings that end here occur in more places: they get a state of their own.
                split = len(edges)
                edges.append(edges[old].copy())
                length.append(length[at] + 1)
                link.append(link[old])
                while at >= 0 and edges[at].get(byte) == old:
                    edges[at][byte] = split
                    at = link[at]
                link[old] = old = split
            link[new] = old
        known = sorted(set(text))
        self.symbols = np.zeros(256, np.int32)
        self.symbols[known] = np.arange(1, len(known) + 1)
        width = len(known) + 1
        # State 0 stays unused, so that every state has a negative.
        self.start = width
        first = np.full(width, -width, np.int32)
        for byte, to in edges[0].items():
            first[self.symbols[byte]] = -(to + 1) * width
        table = np.tile(first, (len(edges) + 1, 1))
        column = self.symbols.tolist()
        rows, columns, states = zip(*((s + 1, column[byte], (to + 1) * width) for s, out in enumerate(edges) for byte, to in out.items())) if text else ((), (), ())
        table[list(rows), list(columns)] = states
        self.moves = table.ravel()
        self.weight = np.log(max(len(text), 2))


@lru_cache(maxsize=256)
def automaton(text: bytes) -> SuffixAutomaton:
    """Built once in each Python worker, so that only the labelled text travels."""
    return SuffixAutomaton(text)


def phrases(texts: list[bytes], languages: list[SuffixAutomaton]) -> np.ndarray:
    """Normalised phrases that each text (row) needs in each language (column)."""
    lengths = np.array([len(t) for t in texts], np.int64)
    pieces = -(-lengths // PIECE)
    text_of = np.repeat(np.arange(len(texts)), pieces)
    number = np.arange(len(text_of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(np.cumsum(lengths) - lengths, pieces) + number * PIECE
    sizes = np.minimum(PIECE, lengths[text_of] - number * PIECE)
    order = np.argsort(-sizes, kind="stable")
    text_of, starts, sizes = text_of[order], starts[order], sizes[order]
    still = np.searchsorted(-sizes, -np.arange(PIECE), side="left")  # pieces longer than 0, 1, 2 ... bytes
    data = np.frombuffer(b"".join(texts), np.uint8)
    needed = np.zeros((len(texts), len(languages)))
    states = [np.full(len(starts), a.start, np.int32) for a in languages]
    begun = [np.ones(len(starts), np.int32) for _ in languages]
    for i in range(PIECE):
        n = still[i]
        if not n:
            break
        column = data[starts[:n] + i]
        for a, state, count in zip(languages, states, begun):
            moved = a.moves[state[:n] + a.symbols[column]]
            count[:n] += moved < 0
            np.abs(moved, out=state[:n])
    most = max(a.weight for a in languages)
    for k, (a, count) in enumerate(zip(languages, begun)):
        needed[:, k] = np.bincount(text_of, count, len(texts)) * (a.weight / most)
    return needed


def learn_languages(labelled: DataFrame, texts: int = LEARNED_TEXTS, size: int = LEARNED_BYTES) -> dict[str, bytes]:
    """Labelled text of each ``lang``: ``size`` bytes at most, in passages from all parts of about ``texts`` texts.

    Texts are chosen by their hash, so that a second run chooses the same, and copies count once.
    """
    rows = labelled.filter("lang is not null and text is not null").select("lang", "text")
    counted = F.broadcast(rows.groupBy("lang").agg(F.count("*").alias("of")))  # one row for each language
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = rows.join(counted, "lang").filter(share * F.col("of") < texts).distinct()

    def passages(group: pd.DataFrame) -> pd.DataFrame:
        cut = sorted({t[i : i + PASSAGE] for t in map(letters_only, group["text"]) for i in range(0, len(t), PASSAGE)})
        picked = np.random.default_rng(1).permutation(len(cut))
        return pd.DataFrame({"lang": group["lang"].iloc[:1], "learned": [b" ".join(cut[i] for i in picked[: size // PASSAGE])]})

    return {r.lang: bytes(r.learned) for r in chosen.groupBy("lang").applyInPandas(passages, "lang string, learned binary").collect() if r.learned}


def language_of(learned: dict[str, bytes], text: str = "text") -> Column:
    """A struct of the most likely language and its score, from 0 to 1: each phrase less makes a language e times as likely."""
    names = sorted(learned)

    @F.pandas_udf("lang string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        read = [letters_only(t) for t in texts]
        known = [i for i, t in enumerate(read) if t and names]
        if known:
            needed = phrases([read[i] for i in known], [automaton(learned[name]) for name in names])
            best = needed.argmin(axis=1)
            score = 1 / np.exp(needed.min(axis=1, keepdims=True) - needed).sum(axis=1)
            found.loc[known, "lang"] = [names[k] for k in best]
            found.loc[known, "score"] = score
        return found

    return guess(text)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``language`` of lang and score, learned from the texts and ``lang`` of ``labelled``."""
    return docs.withColumn(free_name(docs, "language"), language_of(learn_languages(labelled)))


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document. A quarter of the documents is held out from learning."""
    held_out = F.expr("crc32(cast(doc_id as string)) % 4 = 2")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = identify_languages(docs, docs.filter("not held_out"))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
