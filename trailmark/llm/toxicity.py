"""Toxicity scores from a small bidirectional recurrent network.

A text is read in overlapping windows of words, so a few toxic words count as
much in a long text as in a short one; its score is that of its worst window. A
word enters the network by itself and by the characters it begins and ends with,
which tell derived words and spellings that were not learned. Two gated recurrent layers read the
window in either direction, and attention picks the places that matter.

The network is trained in numpy on a bounded sample of labelled texts. Null and
empty texts are one empty window.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.quality_model import held_out
from trailmark.llm.texts import plain_words, read_table

SAMPLE_ROWS = 3_000  # of toxic and of clean texts each, that the network is trained on
WINDOW, STEP = 64, 32
CHARS = 1 << 13  # numbers for a group of characters
INPUTS = ("word", "stem", "head", "tail")
INPUT, HIDDEN = 12, 8
TEXTS_AT_ONCE = 256


class Vocabulary:
    """Numbers of words found in at least ``least`` training texts, and how much each number speaks for a toxic text."""

    def __init__(self, toxic: Sequence[list[bytes]], clean: Sequence[list[bytes]], least: int = 3):
        texts = Counter(w for words in (*toxic, *clean) for w in set(words))
        self.number = {w: i for i, w in enumerate(sorted(w for w, n in texts.items() if n >= least), 1)}
        self.odds = []
        for k, size in enumerate((len(self.number) + 1, CHARS, CHARS, CHARS)):
            bad, good = (sum((np.bincount(np.unique(self.numbers(words)[:, k]), minlength=size) for words in kind), np.zeros(size)) for kind in (toxic, clean))
            odds = np.log((bad + 0.5) / (len(toxic) + 1)) - np.log((good + 0.5) / (len(clean) + 1))
            # A number is telling only as far as it is frequent enough to tell.
            self.odds.append((odds * (bad + good) / (bad + good + 5)).astype(np.float32))
        self.odds[0][0] = 0

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """For each word its own number, or 0, and those of its first four and six bytes and its last three."""
        number = self.number.get
        return np.array([(number(w, 0), crc32(w[:4]) % CHARS, crc32(w[:6]) % CHARS, crc32(w[-3:]) % CHARS) for w in words], np.int32).reshape(-1, 4)


def windows(n_words: int) -> np.ndarray:
    """Where the windows of a text begin. They overlap by half and cover it all."""
    return np.arange(0, max(n_words - STEP, 1), STEP)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Embeddings, one gated recurrent layer in each direction, attention and a logistic output."""

    def __init__(self, odds: Sequence[np.ndarray], seed: int = 0):
        rng = np.random.default_rng(seed)

        def small(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3 / np.sqrt(shape[0]) if len(shape) > 1 else 0.1, shape).astype(np.float32)

        self.p = {}
        for name, known in zip(INPUTS, odds, strict=True):
            self.p[name] = rng.normal(0, 0.01, (len(known), INPUT)).astype(np.float32)
            self.p[name][:, 0] = known / 2
        for way in "fb":
            self.p |= {f"{way}_in": small(INPUT, 3 * HIDDEN), f"{way}_own": small(HIDDEN, 3 * HIDDEN), f"{way}_plus": np.zeros(3 * HIDDEN, np.float32)}
        self.p |= {"look": small(2 * HIDDEN), "out": small(2 * HIDDEN), "out_plus": np.zeros(1, np.float32)}

    def _read(self, way: str, x: np.ndarray, there: np.ndarray, keep: list | None) -> np.ndarray:
        """States of one layer. ``x``: place, window, gates; ``there``: place, window: whether a word is there."""
        own, h = self.p[f"{way}_own"], np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            mine = h @ own
            gates = _sigmoid(x[t, :, : 2 * HIDDEN] + mine[:, : 2 * HIDDEN])
            keeps, resets = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[t, :, 2 * HIDDEN :] + resets * mine[:, 2 * HIDDEN :])
            after = np.where(there[t][:, None], new + keeps * (h - new), h)
            if keep is not None:
                keep.append((t, h, keeps, resets, new, mine[:, 2 * HIDDEN :]))
            states[t] = h = after
        return states

    def _judge(self, states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        look = np.where(there, np.tanh(states) @ self.p["look"] * 4, -1e9)
        weight = np.exp(look - look.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return pooled @ self.p["out"] * 4 + self.p["out_plus"], weight, pooled

    def gate_inputs(self, numbers: np.ndarray) -> dict[str, np.ndarray]:
        """What each word, given by its numbers, adds to the gates of either layer, wherever it stands."""
        inputs = sum(self.p[name][numbers[:, k]] for k, name in enumerate(INPUTS))
        return {way: inputs @ self.p[f"{way}_in"] + self.p[f"{way}_plus"] for way in "fb"}

    def logits(self, gates: dict[str, np.ndarray], ids: np.ndarray, there: np.ndarray) -> np.ndarray:
        """``gates``: ``gate_inputs`` of some words; ``ids``: place, window: which of them stands there."""
        states = [self._read(way, gates[way][ids], there, None) for way in "fb"]
        return self._judge(np.concatenate(states, axis=2), there)[0]

    def slopes(self, ids: np.ndarray, there: np.ndarray, toxic: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean logistic loss and its slope in every parameter."""
        p, kept = self.p, {"f": [], "b": []}
        x = sum(p[name][ids[..., k]] for k, name in enumerate(INPUTS))
        states = np.concatenate([self._read(way, x @ p[f"{way}_in"] + p[f"{way}_plus"], there, kept[way]) for way in "fb"], axis=2)
        logit, weight, pooled = self._judge(states, there)
        loss = float(np.mean(np.logaddexp(0, logit) - toxic * logit))
        d_logit = (_sigmoid(logit) - toxic) / len(toxic)
        g = {"out": 4 * pooled.T @ d_logit, "out_plus": d_logit.sum(keepdims=True)}
        d_pooled = 4 * d_logit[:, None] * p["out"]
        d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
        d_look = weight * (d_weight - (weight * d_weight).sum(axis=0)) * 4
        bent = np.tanh(states)
        g["look"] = np.einsum("tb,tbh->h", d_look, bent)
        d_states = weight[..., None] * d_pooled + d_look[..., None] * p["look"] * (1 - bent**2)
        d_x = np.zeros_like(x)
        for i, way in enumerate("fb"):
            own, d_h = p[f"{way}_own"], 0.0
            d_in = np.empty((*x.shape[:2], 3 * HIDDEN), np.float32)
            g[f"{way}_own"] = np.zeros_like(own)
            for t, h, keeps, resets, new, mine in reversed(kept[way]):
                d = d_states[t, :, i * HIDDEN : (i + 1) * HIDDEN] + d_h
                here = there[t][:, None]
                d_new = np.where(here, d * (1 - keeps), 0) * (1 - new**2)
                d_keeps = np.where(here, d * (h - new), 0) * keeps * (1 - keeps)
                d_resets = d_new * mine * resets * (1 - resets)
                d_in[t] = np.concatenate([d_keeps, d_resets, d_new], axis=1)
                d_mine = np.concatenate([d_keeps, d_resets, d_new * resets], axis=1)
                g[f"{way}_own"] += h.T @ d_mine
                d_h = d_mine @ own.T + np.where(here, d * keeps, d)
            g[f"{way}_in"] = np.einsum("tbi,tbg->ig", x, d_in, optimize=True)
            g[f"{way}_plus"] = d_in.sum(axis=(0, 1))
            d_x += d_in @ p[f"{way}_in"].T
        for k, name in enumerate(INPUTS):
            g[name] = np.zeros_like(p[name])
            np.add.at(g[name], ids[..., k], d_x * there[..., None])
        return loss, g

    def fit(self, ids: np.ndarray, there: np.ndarray, toxic: np.ndarray, rounds: int = 12, batch: int = 128, seed: int = 0) -> None:
        """Adam over batches that are half toxic and half clean, ``rounds`` times over the toxic windows. ``ids``: window, place, numbers."""
        rng = np.random.default_rng(seed)
        kinds = [np.flatnonzero(toxic == k) for k in (0, 1)]
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        # A small sample is learned by heart if it is read too often, a large one needs no 300 batches.
        for step in range(1, int(np.clip(rounds * toxic.sum() / (batch / 2), 40, 300)) + 1):
            rows = np.concatenate([rng.choice(k, batch // 2) for k in kinds])
            _, g = self.slopes(ids[rows].transpose(1, 0, 2), there[rows].T, toxic[rows])
            for name, slope in g.items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope**2 - second[name])
                self.p[name] -= (0.003 * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)


def framed(ids: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows of a text as (window, place, ...), and where they have words. ``ids`` has an entry for each word."""
    places = begins[:, None] + np.arange(WINDOW)
    there = places < len(ids)
    return (ids[np.minimum(places, len(ids) - 1)] if len(ids) else np.zeros((*places.shape, *ids.shape[1:]), np.int32)), there


def train(texts: Sequence[tuple[str | None, int]]) -> tuple[Vocabulary, Network]:
    """``texts``: (text, 1 if toxic). A label does not say where the text is toxic, so the window with the most telling word stands for it.

    Clean texts give that window too, as the hardest to tell, and one at random.
    """
    worded = [(plain_words(text), label) for text, label in texts]
    vocabulary = Vocabulary(*([words for words, label in worded if label == kind] for kind in (1, 0)))
    network, rng = Network(vocabulary.odds), np.random.default_rng(0)
    ids, there, toxic = [], [], []
    for words, label in worded:
        numbers = vocabulary.numbers(words)
        frames, has = framed(numbers, windows(len(words)))
        telling = int((sum(odds[frames[..., k]] for k, odds in enumerate(vocabulary.odds)) * has).max(axis=1).argmax())
        for i in [telling] if label else [telling, int(rng.integers(len(frames)))]:
            ids.append(frames[i])
            there.append(has[i])
            toxic.append(label)
    if len(set(toxic)) == 2:
        network.fit(np.array(ids), np.array(there), np.array(toxic, np.float32))
    return vocabulary, network


def _scores(model) -> Column:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        vocabulary, network = model.value
        worst = []
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            # Each distinct word of these texts is looked up once. The empty word fills empty windows.
            known = defaultdict(count(1).__next__, {b"": 0})
            begins, parts, so_far = [], [], 0
            for text in texts[i : i + TEXTS_AT_ONCE]:
                words = plain_words(text)
                frames = framed(np.fromiter(map(known.__getitem__, words), np.int32, len(words)), windows(len(words)))
                begins.append(so_far)
                so_far += len(frames[0])
                parts.append(frames)
            gates = network.gate_inputs(vocabulary.numbers(list(known)))
            ids, there = (np.concatenate(p) for p in zip(*parts, strict=True))
            logits = np.concatenate([network.logits(gates, ids[j : j + 2048].T, there[j : j + 2048].T) for j in range(0, so_far, 2048)])
            worst.append(np.maximum.reduceat(logits, begins))
        return pd.Series(_sigmoid(np.concatenate(worst)).astype(float) if worst else [], dtype=float)

    return score("text")


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id and score of every text. ``labels``: doc_id and toxic (0 or 1); held-out rows are not learned from.

    The sample has the ``sample_rows`` labelled ids with the smallest hashes of either kind.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(~held_out()).filter("doc_id is not null and toxic in (0, 1)").distinct()
    chosen = [known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for kind in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id").select("text", "toxic", "doc_id").collect()
    model = train([(r["text"], r["toxic"]) for r in sorted(sample, key=lambda r: (r["doc_id"], r["toxic"], r["text"] or ""))])
    return docs.select("doc_id", held_out().alias("held_out"), _scores(docs.sparkSession.sparkContext.broadcast(model)).alias("score"))


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
