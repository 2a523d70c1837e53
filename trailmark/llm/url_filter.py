"""URL filtering: rules for hosts and paths, and a list of single URLs behind a blocked Bloom filter.

The listed URLs are hashed into a Bloom filter of 256-bit blocks, all bits of a
URL in one block, so a page needs one lookup. Pages that the filter passes are
joined with the list itself, which removes its false hits. The filter is
broadcast while its size, known from the length of the list, is within bounds;
beyond that both sides are shuffled by block.

A null URL, or one without ``://``, has an empty host and path, fits no rule and
is on no list. Repeated and null list entries change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.texts import free_name

WORDS = 4  # 64-bit words of a block
BITS_A_URL = 16
PROBES = 8
BROADCAST_BLOCKS = 1_000_000  # 40 MB

#: Verdict and prefix of the allowed or blocked part of the web: a host with its subdomains, then a path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str = "url") -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def url_path(url: str = "url") -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_query(url: str = "url") -> Column:
    """The query with its question mark; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]+)", 1), F.lit(""))


def canonical_url(url: str = "url") -> Column:
    """Host without ``www.`` or ``m.``, path without a final slash or ``.html``, and the query; no scheme or fragment."""
    return F.concat(F.regexp_replace(url_host(url), r"^(www|m)\.", ""), F.regexp_replace(url_path(url), r"(/|\.html)$", ""), url_query(url))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """(verdict, rule) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        of, slash, under = rule.partition("/")
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(slash + under)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _bits(key: str) -> list[Column]:
    """The words of a URL's block with its bits set."""
    places = [F.pmod(F.xxhash64(F.col(key), F.lit(i)), F.lit(64 * WORDS)).cast("int") for i in range(1, PROBES + 1)]
    words = []
    for w in range(WORDS):
        word = F.lit(0).cast("long")
        for at in places:
            # shiftleft uses the last six bits of its count
            word = word.bitwiseOR(F.when(F.floor(at / 64) == w, F.call_function("shiftleft", F.lit(1).cast("long"), at % 64)).otherwise(F.lit(0).cast("long")))
        words.append(word)
    return words


def on_list(pages: DataFrame, listed: DataFrame, into: str = "listed") -> DataFrame:
    """``pages`` with a boolean column ``into``: whether the page's canonical URL is in ``listed`` (column url)."""
    key, block, hit = (free_name(pages, name) for name in ("canonical", "block", "hit"))
    names = [free_name(pages, f"word_{i}") for i in range(WORDS)]
    wanted = listed.select(canonical_url().alias(key)).filter(F.col(key) != "").distinct()
    blocks = wanted.count() * BITS_A_URL // (64 * WORDS) + 1
    place = F.pmod(F.xxhash64(key), F.lit(blocks))
    bloom = wanted.select(place.alias(block), *(b.alias(n) for b, n in zip(_bits(key), names, strict=True))).groupBy(block).agg(*(F.bit_or(n).alias(n) for n in names))
    if blocks <= BROADCAST_BLOCKS:
        bloom = F.broadcast(bloom)
    keyed = pages.withColumn(key, canonical_url()).withColumn(block, place).join(bloom, block, "left")
    possible = F.lit(True)
    for bits, name in zip(_bits(key), names, strict=True):
        possible &= F.coalesce(F.col(name), F.lit(0)).bitwiseAND(bits) == bits
    others = [c for c in pages.columns if c.lower() != into.lower()]
    keyed = keyed.withColumn(hit, possible).select(*others, key, hit)
    # Only pages that the filter passes are looked up, so the others are not shuffled.
    found = keyed.filter(hit).join(wanted.withColumn(into, F.lit(True)), key, "left")
    passed = found.select(*others, F.coalesce(F.col(into), F.lit(False)).alias(into))
    return passed.unionAll(keyed.filter(~F.col(hit)).select(*others, F.lit(False).alias(into)))


def judge_urls(pages: DataFrame, blocked: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, host, path, the rule that fits, and the verdict: the rule's, else block for URLs in ``blocked``."""
    judged = on_list(pages.select("page_id", "url"), blocked)
    judged = judged.select("page_id", url_host().alias("host"), url_path().alias("path"), "listed")
    fits = fitting_rule(F.col("host"), F.col("path"), rules)
    other = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.withColumn("fits", fits).select("page_id", "host", "path", "fits.rule", F.coalesce("fits.verdict", other).alias("verdict"), "listed")
