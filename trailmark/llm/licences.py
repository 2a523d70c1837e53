"""Licence scan with a positional index of rare words.

Every licence notice is a template: its words with their places, the phrases it
cannot do without, and a label. In a file only the licence words that are
rarest in the corpus are looked up. Each says where a template would have to
begin; where enough of them agree, the template's other words are compared at
their places, and the notice counts if its key phrases stand there word for word.
A phrase on its own is a template that must match in full, so all its places
are found.

Words are compared in lower case without punctuation. Null and empty texts have
no words, no labels and score 0.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.texts import plain_words, read_table, text_struct, text_value

ANCHORS = 3  # rare words of a template that are looked up
LEAST = 0.7  # share of a notice's words that must be in place


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    keys: tuple[str, ...]
    phrase: bool = False


PHRASES = tuple(
    Template(label, text, (text,), True)
    for label, text in (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))
)
#: Opening or customary short notices of common licences.
NOTICES = (
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    Template("mit", "Released under the MIT License", ("mit license",)),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ("hereby granted free of charge",)),
    Template("gpl-3.0", "licensed under the GNU General Public License, version 3", ("gnu general public license", "version 3")),
    Template("gpl-2.0", "licensed under the GNU General Public License, version 2", ("gnu general public license", "version 2")),
    *(
        Template(
            f"gpl-{v}.0",
            "under the terms of the GNU General Public License as published by the Free Software Foundation, "
            f"either version {v} of the License, or (at your option) any later version",
            ("gnu general public license as published", f"version {v} of the license"),
        )
        for v in (3, 2)
    ),
    Template("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    Template("cc-by-4.0", "Licensed under CC BY 4.0", ("cc by 4 0",)),
    Template("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ("redistribution and use",)),
    Template("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license v 2 0",)),
)


class LicenceIndex:
    """Templates by their rarest words. ``frequency`` counts the files that hold each licence word."""

    def __init__(self, templates: Sequence[Template], frequency: Mapping[bytes, int], files: int):
        self.templates = [(t, plain_words(t.text), [plain_words(k) for k in t.keys]) for t in templates]
        self.idf = {w: math.log((files + 1) / (frequency.get(w, 0) + 1)) for _, words, _ in self.templates for w in words}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (template, words, _) in enumerate(self.templates):
            rare = sorted(range(len(words)), key=lambda i: (-self.idf[words[i]], i))
            for i in rare[: 1 if template.phrase else ANCHORS]:
                self.postings[words[i]].append((number, i))

    def scan(self, text: str | None) -> tuple:
        words = plain_words(text)
        begins = Counter()  # (template, where it would begin): anchors that agree
        for place, word in enumerate(words):
            if word in self.postings:
                for number, i in self.postings[word]:
                    begins[number, place - i] += 1
        places, base, labels, score = [], set(), set(), 0.0
        for (number, begin), agreed in begins.items():
            template, wanted, keys = self.templates[number]
            at = words[max(begin, 0) : begin + len(wanted)]
            if template.phrase:
                if begin >= 0 and at == wanted:
                    places.append(begin)
                    base.add(template.label)
                    score = 1.0
            elif agreed > 1:
                lead = max(-begin, 0)
                share = sum(map(bytes.__eq__, at, wanted[lead:])) / len(wanted)
                if share >= LEAST and all(any(at[i : i + len(k)] == k for i in range(len(at) - len(k) + 1)) for k in keys):
                    labels.add(template.label)
                    score = max(score, share)
        first, last = (min(places), max(places)) if places else (None, None)
        return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(base | labels)), score


FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licences(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """doc_id and what the scan found. Word frequencies come from all texts; the driver gets one count for each licence word."""
    known = {w for t in templates for w in plain_words(t.text)}
    held = text_value(lambda text: list({w.decode() for w in known.intersection(plain_words(text))}), "array<string>")
    counted = docs.select(F.explode(F.array_append(held, F.lit(""))).alias("word")).groupBy("word").count().collect()
    frequency = {r["word"].encode(): r["count"] for r in counted}
    index = docs.sparkSession.sparkContext.broadcast(LicenceIndex(templates, frequency, frequency.pop(b"", 0)))
    return docs.select("doc_id", text_struct(lambda text: index.value.scan(text), FOUND).alias("found")).select("doc_id", "found.*")


def licences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
