"""Quality rules combined by weak supervision.

Every rule looks at one measure of a text and votes "good", "bad" or abstains.
No rule is trusted as such: expectation-maximisation over the counts of vote
patterns estimates how often each rule is right on good and on bad texts, and a
text's verdict is the posterior probability that it is good. One odd measure
therefore does not reject a text that all other rules like.

A null or empty text has no words and fails the base rule.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.texts import free_name, read_table, spaced_words, text_struct

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
# The commonest function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to in is that for it as was with be by on are this at from or an "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als "
    "le la les et des en un une du dans est que pour qui par sur au avec il "
    "el los las de y que se del al por con para su una lo como más".encode().split()
)
METRICS = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
    "n_repeat_words long, n_upper_words long, n_function_words long"
)


def measure_text(text: str | None) -> tuple[int, ...]:
    words = spaced_words(text)
    if not words:
        return (0, 0, sum(map((text or "").count, SYMBOLS[1:-1])), 0, 0, 0, 0, 0)
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    times = Counter(windows)
    repeated = 0
    if len(times) < len(windows):
        end = 0  # words before this place are counted
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + WINDOW - max(i, end)
                end = i + WINDOW
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS[1:-1])),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        sum(map(bytes.isupper, words)),
        sum(w in FUNCTION_WORDS for w in map(bytes.lower, words)),
    )


def text_metrics() -> Column:
    """The measures that the rules look at, over whole texts."""
    return text_struct(measure_text, METRICS)


@dataclass(frozen=True)
class Rule:
    """Votes good where ``measure`` is at most ``good``, bad where it is over ``bad``, else abstains."""

    name: str
    measure: str
    good: float
    bad: float


#: Measures are shares of the text's words (or lines), so that they mean the same at any length.
RULES = (
    Rule("symbols", "m.n_symbols / m.n_words", 0.05, 0.2),
    Rule("repetition", "m.n_repeat_words / m.n_words", 0.05, 0.2),
    Rule("repeated lines", "m.n_dup_lines / m.n_lines", 0.1, 0.3),
    Rule("capitals", "m.n_upper_words / m.n_words", 0.1, 0.4),
    Rule("word length", "abs(m.word_chars / m.n_words - 6)", 3, 5),
    # Two expected function words in 20 words are added, so that short texts are not judged by a few words.
    Rule("function words", "-(m.n_function_words + 2) / (m.n_words + 20)", -0.1, -0.03),
    Rule("length", "-m.n_words", -40, -3),
)


def votes(metrics: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """One vote for each rule: 1 good, -1 bad, 0 no vote. ``metrics`` names the column of measures."""
    said = []
    for rule in rules:
        value = F.expr(rule.measure.replace("m.", f"`{metrics}`."))
        said.append(F.when(value <= rule.good, 1).when(value > rule.bad, -1).otherwise(0).cast("byte"))
    return F.array(*said)


@dataclass(frozen=True)
class RuleModel:
    """Log-odds of a good text before any vote, and what each rule adds when it votes bad, abstains or votes good."""

    prior: float
    evidence: tuple[tuple[float, float, float], ...]

    def log_odds(self, cast: Column) -> Column:
        total = F.lit(self.prior)
        for i, (bad, silent, good) in enumerate(self.evidence):
            total += F.when(cast[i] == 1, good).when(cast[i] == -1, bad).otherwise(silent)
        return total


#: What is believed of a rule before any text is seen, as counts of bad, silent and good votes.
#: On good texts a rule hardly ever votes bad; a bad text usually breaks some rules and passes others.
ON_GOOD, ON_BAD = np.array([0.5, 5.0, 94.5]), np.array([6.0, 2.0, 12.0])


def estimate(patterns: Mapping[tuple[int, ...], int], rounds: int = 200) -> RuleModel:
    """Expectation-maximisation over counted vote patterns.

    It estimates how each rule votes on good and on bad texts, and so how far
    its votes can be trusted. A bad vote never speaks for a text and a good vote
    never against it, which fixes which of the two classes is the good one.
    """
    cast = np.array(list(patterns), dtype=int)
    n = np.array(list(patterns.values()), dtype=float)
    said = np.stack([cast == v for v in (-1, 0, 1)], axis=2).astype(float)  # pattern, rule, vote
    belief = np.where((cast == -1).any(1), 0.1, 0.95)
    for _ in range(rounds):
        p, q = n * belief, n * (1 - belief)
        on_good = np.tensordot(p, said, 1) + ON_GOOD
        on_bad = np.tensordot(q, said, 1) + ON_BAD
        evidence = np.log(on_good / on_good.sum(1, keepdims=True)) - np.log(on_bad / on_bad.sum(1, keepdims=True))
        evidence[:, 0] = np.minimum(evidence[:, 0], 0)
        evidence[:, 2] = np.maximum(evidence[:, 2], 0)
        prior = np.log((p.sum() + 1) / (q.sum() + 1))
        before, belief = belief, 1 / (1 + np.exp(-(prior + (said * evidence).sum((1, 2)))))
        if np.abs(belief - before).max() < 1e-6:
            break
    return RuleModel(float(prior), tuple(tuple(map(float, e)) for e in evidence))


def fit_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> RuleModel:
    """Learn from all texts. The driver gets one row for each vote pattern: 3 ** len(rules) at most."""
    measured = docs.select(text_metrics().alias("m")).filter("m.n_words > 0")
    counted = measured.groupBy(votes("m", rules).alias("cast")).count().collect()
    return estimate({tuple(r["cast"]): r["count"] for r in counted} or {(0,) * len(rules): 1})


def judge(docs: DataFrame, model: RuleModel, into: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a struct column ``into``: the measures, base_failed, p_good and kept."""
    m = free_name(docs, "measured")
    words = F.col(f"{m}.n_words")
    failed = (words < 10) | (100 * F.col(f"{m}.n_repeat_words") > 20 * words)
    p_good = F.when(words == 0, 0.0).otherwise(1 / (1 + F.exp(-model.log_odds(votes(m, rules)))))
    verdict = F.struct(f"{m}.*", failed.alias("base_failed"), p_good.alias("p_good"), (~failed & (p_good >= 0.5)).alias("kept"))
    return docs.withColumn(m, text_metrics()).withColumn(into, verdict).drop(m)


def quality_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge(docs, fit_rules(docs), "verdict").select("doc_id", "verdict.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents that are more probably good than bad, whichever single rules they break."""
    verdict = free_name(docs, "verdict")
    return judge(docs, fit_rules(docs), verdict).filter(F.col(verdict)["p_good"] >= 0.5).drop(verdict)
