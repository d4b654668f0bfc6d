"""Lookups expressed as joins: pending sources and seen keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def new_keys(df: DataFrame, seen: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key was not read before (left anti join on ``keys``).

    Repeated keys in ``seen`` do not change an anti join, so they are not
    removed first (that would be one more shuffle).
    """
    return df.join(seen.select(*keys), keys, "left_anti")


def pending_sources(wanted: DataFrame, catalog: DataFrame, progress: DataFrame,
                    name: str = "path", size: str = "size", offset: str = "offset") -> DataFrame:
    """Sources that exist and have grown past their saved offset.

    ``wanted`` holds names (duplicates count once), ``catalog`` names with
    their current size, ``progress`` names with the saved offset (missing
    means 0). Empty sources are never pending.
    """
    w = wanted.select(name).distinct()
    cat = catalog.select(name, size)
    prog = progress.select(name, offset)
    return (
        w.join(cat, name, "inner")
        .join(prog, name, "left")
        .withColumn(offset, F.coalesce(F.col(offset), F.lit(0)).cast("long"))
        .filter(F.col(size) > F.col(offset))
        .select(name, F.col(size).cast("long").alias(size), offset)
    )
