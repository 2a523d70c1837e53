"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ro", "sa", "ti") for b in ("ba", "den", "fir", "gol", "hum", "jat", "ket", "lis", "mor")]
SCHEMA = "doc_id long, text string, lang string, source string, size int, level_0 string, linked boolean"


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.1 else "") + (" the of" if rng.random() < 0.2 else "") for _ in range(n))


def odd_corpus() -> list[tuple]:
    """Ordinary texts, copies, near copies, a null, an empty, a blank and a very long text, and columns named like helpers'."""
    texts = [prose(i) for i in range(20)]
    texts += [texts[0], texts[0], texts[1] + " once more", None, "", " \n\t", prose(99, 20_000), "one", "ÄÖ ü É"]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", 7, "x", None) for i, t in enumerate(texts)]
    return [*rows, (None, prose(5), None, None, None, None, True)]
