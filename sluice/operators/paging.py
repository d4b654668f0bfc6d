"""Ordering, paging and unions of sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_sources(dfs: list[DataFrame]) -> DataFrame:
    """Rows of all sources in one DataFrame, aligned by column name.

    A column a source lacks is null; no order and no deduplication.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def ordinal_page(df: DataFrame, order_by: str, offset: int, limit: int) -> DataFrame:
    """Rows numbered from 1 by ``order_by`` and the page ``offset+1 .. offset+limit``.

    A range filter on a key is the scalable way to read a whole table in
    pieces; this operator is for the page view itself. The global order is a
    range-partitioned sort; row numbers come from the sort position, and
    Spark's top-k (``offset`` + ``limit``) keeps only the page's rows per task.
    """
    page = df.orderBy(F.col(order_by).asc()).offset(offset).limit(limit)
    w = Window.orderBy(F.col(order_by).asc())
    return page.withColumn("row_number", F.row_number().over(w) + F.lit(offset))
