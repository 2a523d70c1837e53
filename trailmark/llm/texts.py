"""Small helpers shared by the corpus operators: words of a text, reading tables, free column names."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Digits, lower-case letters and all non-ASCII bytes stay; A-Z become a-z; the rest separates words.
_ALNUM = bytes(
    c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 0x20
    for c in range(256)
)


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8 bytes. A null text has none."""
    return text.encode().split() if text else []


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words without punctuation, as UTF-8 bytes. A null text has none."""
    return text.encode().translate(_ALNUM).split() if text else []


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def free_name(df: DataFrame, stem: str) -> str:
    """A column name close to ``stem`` that ``df`` does not use."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem = f"_{stem}"
    return stem


def text_struct(measure: Callable[[str | None], tuple], fields: str, text: str = "text") -> Column:
    """A struct of ``fields`` ("name type, ..."), made by ``measure`` from each whole text."""
    names = [field.split()[0] for field in fields.split(", ")]

    @F.pandas_udf(fields)
    def apply(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=names)

    return apply(text)


def text_value(measure: Callable[[str | None], object], kind: str, text: str = "text") -> Column:
    """A value of type ``kind``, made by ``measure`` from each whole text."""

    @F.pandas_udf(kind)
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(t) for t in texts], dtype=object)

    return apply(text)
