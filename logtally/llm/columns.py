"""Names for working columns next to columns that a caller chose."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare_name(df: DataFrame, stem: str) -> str:
    """``stem``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem = "_" + stem
    return stem
