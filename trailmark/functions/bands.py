"""Fixed-edge binning (the pandas ``cut`` rule) and the funnel's bin presets.

``edges`` are n + 1 ascending bounds for n labels. Right-closed bins are
(e0, e1], (e1, e2], ...; left-closed bins are [e0, e1), [e1, e2), ...
Values outside every bin, and nulls, get a null label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_bins(
    x: Column,
    edges: Sequence[float],
    labels: Sequence[str],
    right: bool = True,
    include_lowest: bool = False,
) -> Column:
    """Label of the bin each value falls in; values outside every bin and nulls get null."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    out = None
    for i, label in enumerate(labels):
        lo, hi = F.lit(edges[i]), F.lit(edges[i + 1])
        if right:
            low_ok = (x >= lo) if (include_lowest and i == 0) else (x > lo)
            cond = low_ok & (x <= hi)
        else:
            cond = (x >= lo) & (x < hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(None).cast("string"))


# Bin presets of the funnel analysis: (edges, labels, right-closed, and whether the lowest edge is included).
AGE_BANDS = ((17, 24, 34, 44, 54, 64, 120), ("18-24", "25-34", "35-44", "45-54", "55-64", "65+"), True)
AGE_BANDS_ALT = ((0, 25, 35, 45, 100), ("18-25", "26-35", "36-45", "45+"), False)
FRAUD_BANDS = ((-0.01, 0.2, 0.5, 0.8, 1.0), ("low", "medium", "high", "very_high"), True)
CAMERA_BANDS = ((-1, 3, 6, 10), ("low", "medium", "high"), True)
CAMERA_BANDS_ALT = ((0, 40, 70, 100), ("Low", "Medium", "High"), False)
CAMERA_BANDS_SHORT = ((0, 3, 6, 10), ("low(1-3)", "mid(4-6)", "high(7-10)"), True, True)
LATENCY_BANDS = ((-1, 100, 200, 1000), ("low_latency", "medium_latency", "high_latency"), True)
UPLOAD_BANDS = ((-1, 5, 15, 1000), ("slow", "moderate", "fast"), True)


def preset(x: Column, spec: tuple) -> Column:
    """Bin a column with one of the presets above."""
    return fixed_bins(x, *spec)
