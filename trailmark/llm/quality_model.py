"""Quality classifier learned from good texts and unlabelled ones.

Texts known to be good are easy to come by, known bad ones are not. The
classifier therefore learns from trusted good texts and from unlabelled text,
which is a mix of both. The share of good texts in the mix is estimated first;
with it, the error on bad texts follows from the other two, and is kept from
falling below zero, where it would only reflect noise.

Null and empty texts have no words and get the score of such a text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.quality_rules import measure_text
from trailmark.llm.texts import read_table, text_value
from trailmark.session import shared_root

STEPS = (0.01, 0.03, 0.06, 0.1, 0.2, 0.4, 0.7)
FEATURES = 7 * len(STEPS)


def features(text: str | None) -> int:
    """A bit for each step that a measure of the text exceeds. All measures are shares, so length matters little."""
    words, chars, symbols, lines, dup_lines, repeats, capitals, common = measure_text(text)
    n = words + 5
    bars = (text or "").count(" | ")
    shares = (symbols / n, repeats / n, dup_lines / (lines + 5), capitals / n, bars / n, (common + 1) / n)
    size = chars / max(words, 1) / 20
    return sum((s > step) << i for i, (s, step) in enumerate((s, step) for s in (*shares, size) for step in STEPS))


def unpacked(bits: np.ndarray) -> np.ndarray:
    """The features as numbers, one row a text, with a constant at the end."""
    return np.column_stack([(bits[:, None] >> np.arange(FEATURES)) & 1, np.ones(len(bits), np.int64)]).astype(float)


def good_share(scores: np.ndarray, good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts in the mix, from the number of texts of both at each score.

    Above any score the mix holds at least its good texts, so the smallest
    quotient of the two shares above a score bounds the estimate from above.
    """
    order = np.argsort(-scores)
    ends = np.append(np.flatnonzero(np.diff(scores[order])), len(order) - 1)  # equal scores belong together
    good_above, mixed_above = (np.cumsum(n[order])[ends] for n in (good, mixed))
    enough = good_above >= 0.1 * good.sum()
    quotients = (mixed_above[enough] + 1) / mixed.sum() / (good_above[enough] / good.sum())
    return float(np.clip(quotients.min(), 0.05, 0.99))


def _fit(x: np.ndarray, good: np.ndarray, mixed: np.ndarray, prior: float | None, rounds: int = 400) -> np.ndarray:
    """Logistic weights. Without a prior the model tells good texts from the mix; with one, good from bad."""
    weights = np.zeros(x.shape[1])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    good, mixed = good / good.sum(), mixed / mixed.sum()

    def slope(share: np.ndarray, sign: int) -> np.ndarray:
        """Slope of the mean logistic loss of texts as good (1) or bad (-1)."""
        return x.T @ (share * -sign / (1 + np.exp(np.clip(sign * (x @ weights), -30, 30))))

    for step in range(1, rounds + 1):
        if prior is None:
            down = slope(good, 1) + slope(mixed, -1)
        else:
            bad_loss = np.logaddexp(0, x @ weights)
            bad = slope(mixed, -1) - prior * slope(good, -1)
            down = prior * slope(good, 1) + bad if mixed @ bad_loss >= prior * (good @ bad_loss) else -bad
        down += 1e-4 * weights
        first, second = 0.9 * first + 0.1 * down, 0.99 * second + 0.01 * down**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def train(bits: np.ndarray, good: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and the estimated share of good texts, from how many texts of either kind have the features ``bits``."""
    x = unpacked(bits)
    prior = good_share(x @ _fit(x, good, mixed, None), good, mixed)
    return _fit(x, good, mixed, prior), prior


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of the rows that no label is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, good_ids: DataFrame) -> DataFrame:
    """doc_id and score of every text. ``good_ids`` (doc_id) names the trusted texts; held-out rows are not learned from.

    All other documents are the unlabelled mix. The driver gets only how many texts have the same features.
    """
    shared_root(docs.sparkSession)
    seen = docs.select("doc_id", held_out().alias("held_out"), text_value(features, "long").alias("bits")).checkpoint()
    trusted = good_ids.select("doc_id").distinct().withColumn("good", F.lit(1))
    counts = seen.filter(~F.col("held_out")).join(trusted, "doc_id", "left").groupBy("bits").agg(F.sum(F.coalesce("good", F.lit(0))), F.count("*")).collect()
    bits, good, mixed = np.array([tuple(r) for r in sorted(counts)], np.int64).reshape(-1, 3).T
    weights = train(bits, good, mixed)[0] if good.sum() else np.zeros(FEATURES + 1)

    @F.pandas_udf("double")
    def score(bits: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-(unpacked(bits.to_numpy()) @ weights))))

    return seen.select("doc_id", "held_out", score("bits").alias("score"))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the documents labelled as good."""
    labels = read_table(spark, tables_dir, "labels")
    scored = score_quality(read_table(spark, tables_dir, "documents"), labels.filter("quality = 1"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
