"""The corpus operators on odd rows and empty tables, and against brute force."""

from __future__ import annotations

import math
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.rows import SCHEMA, odd_corpus, prose
from trailmark.llm import decontaminate, language_model, licences, mixing, near_copies, quality_model, quality_rules, shards, toxicity, url_filter
from trailmark.llm.texts import spaced_words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_corpus(), SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_measures_of_a_text():
    words, chars, symbols, lines, dup_lines, repeated, upper, _ = quality_rules.measure_text("a b c d e f\na b c d e f\n#|")
    assert (words, chars, symbols, lines, dup_lines, repeated, upper) == (13, 14, 2, 3, 1, 12, 0)
    assert quality_rules.measure_text(None)[0] == 0


def test_rules_keep_prose_and_reject_junk(spark):
    junk = [(100 + i, " ".join(f"{w}###" for w in prose(i).split()), None) for i in range(12)]
    rows = spark.createDataFrame([(i, prose(i), "x") for i in range(60)] + junk + [(200, None, None)], "doc_id long, text string, verdict string")
    judged = quality_rules.judge(rows, quality_rules.fit_rules(rows), "of").select("doc_id", "of.kept").collect()
    assert {r.doc_id for r in judged if r.kept} == set(range(60))


def test_estimate_trusts_no_single_rule():
    model = quality_rules.estimate({(1, 1, 1): 900, (-1, 1, 1): 5, (-1, -1, -1): 90, (1, -1, -1): 10})
    assert model.prior > 0 and all(bad <= 0 <= good for bad, _, good in model.evidence)


def _brute_groups(rows, like):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        n = min(like.shingle, len(words))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= like.percent * len(sets[a] | sets[b]) and low[a] != low[b]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return low


def test_near_copies_equal_brute_force(spark):
    base = prose(1, 100).split()
    rows = [(i, t) for i, t, *_ in odd_corpus() if i is not None and len(t or "") < 10_000]
    # Copies with more and more words changed: a chain in which only neighbours are linked, and a hot group.
    rows += [(100 + i, " ".join([f"w{j}" if j < 2 * i else w for j, w in enumerate(base)])) for i in range(12)]
    rows += [(200 + i, " ".join(w if j != 3 * i else f"v{i}" for j, w in enumerate(base))) for i in range(30)]
    like = near_copies.Likeness(shingle=3, percent=85)
    got = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), like).collect()
    assert {r.doc_id: r.component_id for r in got} == _brute_groups(rows, like)


def test_one_of_each_group_stays(spark, docs, no_docs):
    kept = near_copies.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {20, 21, 22}.isdisjoint(ids) and {0, 1, 23, 24, 25, None} <= set(ids)
    assert near_copies.near_copy_groups(no_docs).count() == 0


def test_tiles_cover_a_reordered_passage():
    item = list(range(1, 31))
    text = [99] * 4 + item[15:30] + [98] + item[:15] + [97]
    assert decontaminate.tile(text, item) == [(4, 15, 15), (20, 0, 15)]
    assert decontaminate.tile([1, 2, 3, 4], [1, 2, 3, 4]) == []


def test_leaks_are_found_and_clean_texts_left_alone(spark, docs, no_docs):
    passage = prose(500, 30).split()
    items = spark.createDataFrame([(1, " ".join(passage)), (2, None), (3, "the of"), (1, " ".join(passage))], "item_id long, text string")
    leaking = [(900, prose(7) + " " + " ".join(passage[15:] + ["and"] + passage[:15]).upper(), *[None] * 5)]
    found = decontaminate.find_leaks(docs.unionAll(spark.createDataFrame(leaking, SCHEMA)), items).collect()
    assert [(r.doc_id, r.item_id, r.coverage) for r in found] == [(900, 1, 1.0)]
    assert decontaminate.find_leaks(no_docs, items).count() == 0
    assert decontaminate.find_leaks(docs, items.filter("false")).count() == 0


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000)], "d string, l string, tokens long")
    got = {(r.d, r.l): round(r.budget) for r in mixing.leaf_budgets(leaves, ["d", "l"], {}, 400, 2).collect()}
    assert got == {("a", "x"): 20, ("a", "y"): 180, ("b", "x"): 200}


def test_mix_keeps_to_the_budget(spark, docs, no_docs):
    tree = {"language": docs["lang"], "source": docs["source"]}
    mixed = mixing.mix(docs, tree, {}, budget=2000).collect()
    assert 0 < sum(len(spaced_words(r.text)) for r in mixed if r.source) <= 2000
    assert mixing.mix(docs, tree, {}, budget=2000).columns == [*docs.columns, "epoch"]
    assert mixing.mix(no_docs, {"source": no_docs["source"]}).count() == 0


def test_shards_are_even_and_slots_gapless(spark, docs, no_docs):
    dealt = shards.shard(docs.filter("doc_id <> 26"), 4).select("doc_id", "dealt.*").collect()
    by_shard, slots = Counter(), defaultdict(list)
    for r in dealt:
        by_shard[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(by_shard.values()) - min(by_shard.values()) <= 2 * max(r.size for r in dealt)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.shard(no_docs, 4).count() == 0


def test_splitters_split_one_hot_text():
    keys = shards.Splitters([(5, 10), (5, 20), (9, 0)])
    assert keys.place(np.array([4, 5, 5, 5, 9, 9]), np.array([99, 9, 10, 25, -1, 0])).tolist() == [0, 0, 1, 2, 2, 3]


def test_licence_phrases_equal_a_plain_search(spark, docs, no_docs):
    texts = ["All rights reserved. CC BY, all RIGHTS reserved", "gnu general public license version 3", "cc by-nc", "Released under the MIT License.", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [tuple(r)[2:7] for r in licences.scan_licences(rows).orderBy("doc_id").collect()]
    assert got == [(3, 0, 5, "cc-by,reserved", "cc-by,reserved"), (1, 1, 1, "gpl", "gpl"), (1, 0, 0, "cc-by", "cc-by"), (0, None, None, "", "mit"), (0, None, None, "", "")]
    assert licences.scan_licences(docs).count() == docs.count() and licences.scan_licences(no_docs).count() == 0


def test_word_scores_equal_plain_counts(spark, docs, no_docs):
    training = docs.filter("doc_id % 5 <> 1")
    counts = Counter(w for r in training.collect() for w in [*(r.text or "").encode().lower().split(), b""])
    total, distinct = sum(counts.values()), len(counts)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in language_model.score_texts(docs, training).collect():
        words = [*(texts[r.doc_id] or "").encode().lower().split(), b""]
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert r.n_tokens == len(words) and r.n_known == sum(counts[w] > 0 for w in words) and math.isclose(r.base_score, want, rel_tol=1e-9)
    assert language_model.score_texts(docs, no_docs).count() == docs.count()


def test_gpl_file_headers_name_their_version(spark):
    header = """# {0} is free software: you can redistribute it and/or modify it under the terms of the GNU
    # {1}General Public License as published by the Free Software Foundation, either version {2} of
    # the License, or (at your option) any later version."""
    texts = [header.format("This program", "", 3), header.format("Foo", "", 2), header.format("Foo", "Lesser ", 3)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in licences.scan_licences(rows).orderBy("doc_id").collect()] == ["gpl,gpl-3.0", "gpl,gpl-2.0", "gpl"]


def test_every_pair_of_words_counts(spark):
    texts = ["one two", "one two", "one three", "four one", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ends = [["", *(t or "").split(), ""] for t in texts]
    pairs, words = Counter(p for t in ends for p in zip(t, t[1:])), Counter(w for t in ends for w in t[1:])
    total, weight = sum(words.values()), language_model.PAIR_WEIGHT
    for r in language_model.score_texts(rows, rows).collect():
        want = 0
        for before, word in zip(ends[r.doc_id], ends[r.doc_id][1:]):
            alone = (words[word] + 0.5) / (total + 0.5 * (len(words) + 1))
            want += math.log10(weight * pairs[before, word] / words[before] + (1 - weight) * alone)
        assert r.score == pytest.approx(want, abs=0.01 * r.n_tokens)


def test_repeated_rows_are_all_scored_by_a_large_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PIECE_CHARS", 5)
    rows = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, None), (None, None), (1, "three")], "doc_id long, text string")
    assert Counter((r.doc_id, r.n_tokens) for r in language_model.score_texts(rows, rows).collect()) == {(1, 3): 2, (None, 1): 2, (1, 2): 1}


def test_scores_do_not_depend_on_pieces_and_chunks(spark, docs, no_docs, monkeypatch):
    twice = docs.unionAll(docs).coalesce(1)
    whole = language_model.score_texts(twice, docs).collect()
    monkeypatch.setattr(language_model, "PIECE_CHARS", 20_000)
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 500)
    parted = language_model.score_texts(twice, docs).collect()
    rows = [sorted(((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in x)) for x in (whole, parted)]
    assert len(rows[0]) == len(rows[1]) == 2 * docs.count()
    assert language_model.score_texts(no_docs, docs).count() == 0
    assert all(a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], rel=0.005) for a, b in zip(*rows, strict=True))


def test_slopes_of_the_network_equal_differences():
    rng = np.random.default_rng(0)
    net = toxicity.Network([np.zeros(9, np.float32)] + [np.zeros(toxicity.CHARS, np.float32)] * 3)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    ids, there, toxic = rng.integers(0, 9, (6, 5, 4)), np.arange(6)[:, None] < np.array([6, 3, 1, 5, 2]), np.array([1.0, 0, 1, 0, 1])
    _, slopes = net.slopes(ids, there, toxic)
    for name in ("f_own", "b_in", "look", "out", "word"):
        at = np.unravel_index(np.abs(slopes[name]).argmax(), slopes[name].shape)
        net.p[name][at] += 1e-3
        above = net.slopes(ids, there, toxic)[0]
        net.p[name][at] -= 2e-3
        below = net.slopes(ids, there, toxic)[0]
        net.p[name][at] += 1e-3
        assert (above - below) / 2e-3 == pytest.approx(slopes[name][at], rel=0.02)


def _held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_toxic_words_are_learned(spark, docs, no_docs):
    # Made-up insults stand for toxic words.
    rows = [(i, prose(i, 150) + (" blorko zzap " if i % 3 == 0 else " ") + prose(i + 1000, 150)) for i in range(150)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).filter("held_out").collect()
    assert all(_held_out(r.doc_id) for r in scored)
    assert sum((r.score >= 0.7) == (r.doc_id % 3 == 0) for r in scored) >= 0.95 * len(scored)
    assert toxicity.score_toxicity(docs, labels.filter("false")).filter("score is null").count() == 0
    assert toxicity.score_toxicity(no_docs, labels).count() == 0


def test_quality_is_learned_from_good_texts_alone(spark, docs, no_docs):
    rows = [(i, prose(i) if i % 4 else " ".join(f"{w}$$$" for w in prose(i).split())) for i in range(200)]
    good = spark.createDataFrame([(i,) for i, _ in rows if i % 4 and i % 3 == 0], "doc_id long")
    scored = quality_model.score_quality(spark.createDataFrame(rows, "doc_id long, text string"), good).filter("held_out").collect()
    assert sum((r.score >= 0.5) == bool(r.doc_id % 4) for r in scored) >= 0.95 * len(scored)
    assert quality_model.score_quality(docs, good).count() == docs.count() and quality_model.score_quality(no_docs, good).count() == 0


def test_urls_are_judged_by_rule_then_list(spark):
    urls = ["https://A.Example.org/es/1?x", "http://example.org/en/12", "http://b.com/de/", "http://b.com", "x", None, "https://www.bad.net/p/#q", "http://good.net/p", "http://c.org"]
    pages = spark.createDataFrame([(i, u, True) for i, u in enumerate(urls)], "page_id long, url string, block boolean")
    listed = spark.createDataFrame([("http://bad.net/p",), (None,), ("http://bad.net/p/",)], "url string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed).orderBy("page_id").collect()]
    assert got == [
        ("a.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"),
        ("b.com", "/de/", "com/de/", "block"),
        ("b.com", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("www.bad.net", "/p/", None, "block"),
        ("good.net", "/p", None, "allow"),
        ("c.org", "", None, "allow"),
    ]
    assert url_filter.on_list(pages, listed).columns == [*pages.columns, "listed"]


def _plain_budgets(tree: dict, weights: dict, budget: float, epochs: int, path: tuple = ()) -> dict:
    """Budgets by filling all branches alike, little by little: a full one leaves the rest to its siblings."""

    def most(node, at) -> float:
        if weights.get("/".join(at), 1.0) == 0:
            return 0.0
        return node * epochs if isinstance(node, int) else sum(most(child, (*at, name)) for name, child in node.items())

    room = {name: most(child, (*path, name)) for name, child in tree.items()}
    share = dict.fromkeys(tree, 0.0)
    left = budget
    while left > 1e-9 and (hungry := [n for n in tree if room[n] - share[n] > 1e-9]):
        total = sum(weights.get("/".join((*path, n)), 1.0) for n in hungry)
        part = {n: weights.get("/".join((*path, n)), 1.0) / total for n in hungry}
        given = min(left, *((room[n] - share[n]) / part[n] for n in hungry))
        for n in hungry:
            share[n] += given * part[n]
        left -= given
    out = {}
    for name, child in tree.items():
        if weights.get("/".join((*path, name)), 1.0) > 0:
            out |= {(*path, name): share[name]} if isinstance(child, int) else _plain_budgets(child, weights, share[name], epochs, (*path, name))
    return out


@pytest.mark.parametrize("seed", range(5))
def test_budgets_equal_a_plain_division(spark, seed):
    rng = np.random.default_rng(seed)
    tree = {d: {s: int(rng.integers(1, 200)) for s in "xyz"[: rng.integers(1, 4)]} for d in "abcd"}
    paths = [d for d in tree] + [f"{d}/{s}" for d in tree for s in tree[d]]
    weights = {p: float(rng.choice([0, 1, 2, 5])) for p in paths if rng.random() < 0.7}
    budget = float(rng.integers(10, 1500))
    leaves = spark.createDataFrame([(d, s, n) for d, of in tree.items() for s, n in of.items()], "d string, s string, tokens long")
    got = {(r.d, r.s): r.budget for r in mixing.leaf_budgets(leaves, ["d", "s"], weights, budget, 2).collect()}
    want = {path: b for path, b in _plain_budgets(tree, weights, budget, 2).items() if weights.get(path[0], 1.0) > 0}
    assert got == pytest.approx(want, abs=1e-6)


def _plain_tiles(text: list[int], item: list[int], least: int) -> int:
    """Tokens covered when the longest free common run is marked again and again, found by trying all pairs of places."""
    text, item, covered = list(text), list(item), 0
    while True:
        best = (0, 0, 0)
        for t in range(len(text)):
            for i in range(len(item)):
                n = 0
                while t + n < len(text) and i + n < len(item) and text[t + n] == item[i + n] > 0:
                    n += 1
                best = max(best, (n, -t, -i))
        n, t, i = best[0], -best[1], -best[2]
        if n < least:
            return covered
        text[t : t + n], item[i : i + n], covered = [-1] * n, [-2] * n, covered + n


def test_tiles_equal_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(150):
        text, item = (rng.integers(0, 4, rng.integers(1, 30)).tolist() for _ in range(2))
        tiles = decontaminate.tile(text, item, 3)
        assert sum(n for _, _, n in tiles) == _plain_tiles(text, item, 3)
        assert all(text[t : t + n] == item[i : i + n] for t, i, n in tiles)


def test_a_word_repeated_without_end_is_tiled_at_once():
    started = time.perf_counter()
    assert decontaminate.tile([7] * 10_000, [7] * 1_000) == [(0, 0, 1_000)]
    assert time.perf_counter() - started < 2


def test_probabilities_after_any_word_add_up_to_one(spark):
    # Each text asks for one word after "a", "b" or a word that training never saw.
    training = spark.createDataFrame([(i, t) for i, t in enumerate(["a b a", "b b", "a c", "c"] * 3)], "doc_id long, text string")
    words = ["a", "b", "c", "new"]
    for first in ("a", "c", "unseen"):
        asked = [(w, f"{first} {w}") for w in words] + [("", first)]
        got = {r.doc_id: r.score for r in language_model.score_texts(spark.createDataFrame(asked, "doc_id string, text string"), training).collect()}
        begin = language_model.score_texts(spark.createDataFrame([("x", first)], "doc_id string, text string"), training).first()
        alone = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame([(w, w) for w in words], "doc_id string, text string"), training).collect()}
        # What follows the second word is the same in both texts but for what came before it.
        ends = {w: _end_after(alone[w], w, training) for w in words}
        start = got[""] - _end_after(begin, first, training)
        total = sum(10 ** (got[w] - start - ends[w]) for w in words) + 10 ** (got[""] - start)
        assert total == pytest.approx(1)


def _end_after(row, word: str, training) -> float:
    """log10 of the probability that a text ends after ``word``, from the counts of the training texts."""
    pairs, counts = Counter(), Counter()
    for r in training.collect():
        seen = [*r.text.split(), ""]
        counts.update(seen)
        pairs.update(zip(seen, seen[1:]))
    alone = (counts[""] + 0.5) / (row.train_tokens + 0.5 * (len(counts) + 1))
    weight = language_model.PAIR_WEIGHT if counts[word] else 0
    return math.log10(weight * pairs[word, ""] / max(counts[word], 1) + (1 - weight) * alone)


def test_counts_of_pairs_in_one_byte():
    n = np.array([*range(1, language_model.EXACT + 1), 1000, 10**6, 10**9])
    back = language_model.restored(language_model.quantised(n))
    assert (back[: language_model.EXACT] == n[: language_model.EXACT]).all() and np.allclose(back, n, rtol=0.07)


def test_listed_urls_differ_by_their_query(spark):
    pages = spark.createDataFrame([(i, f"http://www.v.net/watch?v={i}#t", None) for i in range(3)] * 2, "page_id long, url string, listed string")
    listed = spark.createDataFrame([("https://v.net/watch?v=1",)], "url string")
    got = url_filter.on_list(pages, listed)
    assert sorted((r.page_id, r.listed) for r in got.collect()) == [(0, False), (0, False), (1, True), (1, True), (2, False), (2, False)]
    assert url_filter.judge_urls(pages.limit(0), listed).count() == 0
