"""The language identifier against brute force, on odd rows and on texts held out from learning."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from trailmark.llm import language_id

# Made-up languages: each has word parts of its own.
PARTS = {"aa": ["ka", "lo", "mi", "ter"], "bb": ["schu", "ein", "lich", "ter"], "çç": ["é", "ou", "aux", "ter"]}


def speech(lang: str, seed: int, words: int = 40) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choice(PARTS[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def greedy_phrases(text: bytes, learned: bytes) -> int:
    """Longest matches from the left, found by searching the learned text itself."""
    n = at = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in learned:
            size += 1
        n, at = n + 1, at + size
    return n


def test_phrases_equal_brute_force():
    rng = np.random.default_rng(7)
    learned = [bytes(rng.choice(list(b"abc "), 300).astype(np.uint8)), speech("çç", 1).encode()]
    texts = [bytes(rng.choice(list(b"abc "), n).astype(np.uint8)) for n in (1, 2, 40, language_id.PIECE)]
    got = language_id.phrases(texts, [language_id.SuffixAutomaton(t) for t in learned[:1]])
    assert got[:, 0].tolist() == [greedy_phrases(t, learned[0]) for t in texts]
    accents = [speech("çç", n, 3).encode() for n in range(5)]
    got = language_id.phrases(accents, [language_id.SuffixAutomaton(learned[1])])
    assert got[:, 0].tolist() == [greedy_phrases(t, learned[1]) for t in accents]


def test_pieces_of_a_long_text_add_up():
    automaton = language_id.SuffixAutomaton(speech("aa", 1).encode())
    long = speech("aa", 2, 1000).encode()
    pieces = [long[i : i + language_id.PIECE] for i in range(0, len(long), language_id.PIECE)]
    assert language_id.phrases([long], [automaton])[0, 0] == language_id.phrases(pieces, [automaton]).sum()


def test_held_out_texts_and_odd_rows(spark):
    rows = [(i, speech(lang, i), lang, "x", 0.5) for lang in PARTS for i in range(20)] * 2
    rows += [(99, None, "aa", None, None), (98, "", "aa", None, None), (97, "12 ... !?", "bb", None, None), (None, speech("bb", 50), None, None, None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string, score double")
    unseen = [(i, speech(lang, i, 5), lang, "x", 0.5) for lang in PARTS for i in range(100, 130)]
    docs = spark.createDataFrame(unseen + [(1, None, "aa", "x", 0.5), (2, " 7\n", None, None, None), (3, speech("bb", 1, 50_000), "bb", "x", 0.5)], labelled.schema)
    got = language_id.identify_languages(docs, labelled).select("doc_id", "lang", F.col("_language.lang").alias("found"), F.col("_language.score").alias("sure")).collect()
    assert len(got) == len(unseen) + 3
    assert all(r.found == r.lang and 0.3 < r.sure <= 1 for r in got if r.doc_id > 2)
    assert [(r.found, r.sure) for r in got if r.doc_id <= 2] == [("und", 0.0)] * 2


def test_nothing_labelled_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "words", None)], none.schema)
    assert language_id.identify_languages(docs, none).first().language.lang == "und"
    assert language_id.identify_languages(none, docs).count() == 0


def test_every_document_of_the_tables_has_a_language(spark, sf0001):
    found = language_id.languages_job(spark, sf0001)
    truth = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").collect()
    assert len(rows) == truth.count() and {r.held_out for r in rows} == {True, False}
    assert np.mean([r.lang == r.lang_pred for r in rows if r.held_out]) > 0.95
