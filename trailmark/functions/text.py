"""Text normalisation shared by the cleaning operators.

Warehouse extracts are padded and mixed-case. The cleaning rules treat text
that is empty after trimming as missing, so ``clean`` returns null there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """Trimmed text, null when empty after trimming."""
    return F.nullif(F.trim(col_of(c)), F.lit(""))


def lower_clean(c: str | Column) -> Column:
    """Trimmed, lower-cased text; null when empty."""
    return F.lower(clean(c))


def upper_clean(c: str | Column) -> Column:
    """Trimmed, upper-cased text; null when empty."""
    return F.upper(clean(c))


def raw_missing(c: str | Column) -> Column:
    """1 when the raw value is null or the empty string (blanks are present)."""
    x = col_of(c)
    return F.when(x.isNull() | (x == F.lit("")), 1).otherwise(0).cast("int")


def flag(cond: Column) -> Column:
    """A 0/1 integer flag; a null condition gives 0."""
    return F.when(cond, 1).otherwise(0).cast("int")
