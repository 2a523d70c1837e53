"""Dealing a corpus into shards of equal size by sampled splitters.

Records are put in order of a key: the hash of the text, then of the id. A
sample of keys, in which a record's chance grows with its size, gives the
splitters of many small ranges of about equal bytes. Ranges that came out too
large are split again by a sample of their own, so a text with very many copies
spreads over several ranges. Exact sums of the ranges and a running sum within
each give every record its place in the whole order, and so its shard and slot.

Equal texts are neighbours in the order: they share a shard unless they fill it
or a border falls among them. Null texts have size 0 plus the record's fixed
part. Records equal in id and text share a key and stay in one range.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.llm.texts import free_name, read_table
from trailmark.session import shared_root

RECORD_BYTES = 8
SAMPLES = 16  # expected sampled keys for each range
RANGES_A_SHARD = 16
RANGE_BYTES = 256 << 20  # ranges grow in number, not in size, with the corpus


class Splitters:
    """Sorted composite keys; ``place`` gives the number of splitters at or below each key."""

    def __init__(self, keys: list[tuple[int, int]]):
        keys = sorted(set(keys))
        self.first = np.array([k[0] for k in keys], dtype=np.int64)
        self.second = np.array([k[1] for k in keys], dtype=np.int64)

    def keys(self) -> list[tuple[int, int]]:
        return list(zip(self.first.tolist(), self.second.tolist(), strict=True))

    def place(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        low = np.searchsorted(self.first, first, "left")
        high = np.searchsorted(self.first, first, "right")
        split = np.flatnonzero(low < high)
        for key in np.unique(first[split]):  # texts so frequent that several splitters lie in them
            rows = split[first[split] == key]
            low[rows] += np.searchsorted(self.second[low[rows[0]] : high[rows[0]]], second[rows], "right")
        return low


def _placed(records: DataFrame, splitters: Splitters, into: str, first: str, second: str) -> DataFrame:
    shared = records.sparkSession.sparkContext.broadcast(splitters)

    @F.pandas_udf("int")
    def place(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(shared.value.place(a.to_numpy(np.int64), b.to_numpy(np.int64)))

    return records.withColumn(into, place(first, second))


def _sampled(records: DataFrame, step: float, seed: int) -> list[tuple[int, int, float]]:
    """Keys drawn with chance size / step, and what each stands for: at least its own size."""
    chance = F.pmod(F.xxhash64("text_key", "id_key", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    drawn = records.filter(chance < F.col("size") / step).select("text_key", "id_key", F.greatest("size", F.lit(step)))
    return sorted(tuple(r) for r in drawn.collect())


def choose_splitters(records: DataFrame, range_bytes: float) -> Splitters:
    """Splitters of ranges of about ``range_bytes``. ``records`` has text_key, id_key and size.

    The driver gets about ``SAMPLES`` keys for each range, never the records.
    """

    def boundaries(sample: list[tuple[int, int, float]]) -> list[tuple[int, int]]:
        found, filled = [], 0.0
        for first, second, stands_for in sample:
            filled += stands_for
            if filled >= range_bytes:
                found.append((first, second))
                filled = 0.0
        return found

    splitters = Splitters(boundaries(_sampled(records, range_bytes / SAMPLES, 0)))
    for again in range(1, 4):
        placed = _placed(records, splitters, "range", "text_key", "id_key")
        large = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.min("id_key") != F.max("id_key")).filter(F.col("bytes") > 2 * range_bytes)
        overfull = [r[0] for r in large.filter(large[2]).collect()]
        if not overfull:
            break
        inside = placed.join(F.broadcast(records.sparkSession.createDataFrame([(r,) for r in overfull], "range int")), "range")
        splitters = Splitters(splitters.keys() + boundaries(_sampled(inside, range_bytes / SAMPLES / 4, again)))
    return splitters


def shard(docs: DataFrame, n_shards: int, into: str = "dealt") -> DataFrame:
    """``docs`` with a struct column ``into``: size, shard and slot (0, 1, 2 ... in each shard).

    The rows of a range come out of one task together, in order.
    """
    shared_root(docs.sparkSession)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_BYTES
    text_key, id_key = F.xxhash64("text"), F.xxhash64("doc_id")
    keys = docs.select(text_key.alias("text_key"), id_key.alias("id_key"), size.alias("size")).checkpoint()
    total = keys.agg(F.sum("size")).first()[0] or 1
    splitters = choose_splitters(keys, min(RANGE_BYTES, total / n_shards / RANGES_A_SHARD))

    in_order = Window.partitionBy(F.lit(0)).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = _placed(keys, splitters, "range", "text_key", "id_key").groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    ranges = sums.select("range", *(F.coalesce(F.sum(c).over(in_order), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows"))).checkpoint()

    def numbered(rows: DataFrame, first: str, second: str, bytes_: str, at: str) -> DataFrame:
        """Shard and place in the whole order. A record belongs to the shard that holds its middle byte."""
        placed = _placed(rows, splitters, at, first, second)
        placed = placed.join(ranges, placed[at] == ranges["range"]).drop("range")
        within = Window.partitionBy(at).orderBy(first, second)
        upto = F.col("bytes_before") + F.sum(bytes_).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        number = F.floor((upto - F.col(bytes_) / 2) * n_shards / total).cast("int")
        return placed.select(
            *rows.columns, F.struct(F.least(number, F.lit(n_shards - 1)).alias("shard"), (F.col("rows_before") + F.row_number().over(within) - 1).alias("place")).alias(at)
        )

    begins = numbered(keys, "text_key", "id_key", "size", "at").groupBy("at.shard").agg(F.min("at.place").alias("begin"))
    begin = {r["shard"]: r["begin"] for r in begins.collect()}
    first, second, bytes_, at = (free_name(docs, name) for name in ("text_key", "id_key", "size", "at"))
    keyed = docs.withColumns({first: text_key, second: id_key, bytes_: size})
    start = F.element_at(F.create_map(*(F.lit(x) for pair in (begin or {0: 0}).items() for x in pair)), F.col(at)["shard"])
    dealt = F.struct(F.col(bytes_).alias("size"), F.col(at)["shard"].alias("shard"), (F.col(at)["place"] - start).alias("slot"))
    return numbered(keyed, first, second, bytes_, at).select(*docs.columns, dealt.alias(into))


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, for 24 shards of equal bytes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return shard(docs, 24).select(
        "doc_id", "dealt.size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "dealt.shard", "dealt.slot", F.lit(None).cast("int").alias("grown_shard")
    )


def deal_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents with their size, shard and slot."""
    dealt = free_name(docs, "dealt")
    return shard(docs, 24, dealt).select(*docs.columns, *(F.col(dealt)[c].alias(free_name(docs, c)) for c in ("size", "shard", "slot")))
