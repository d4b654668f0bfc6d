"""Exact duplicates: frequent texts are settled on the map side, the others by a shuffle.

A digest that a large share of all rows carry would send those rows to one
task. Misra-Gries counters find every such digest in one pass; one exact pass
then counts the few candidates and picks the row that stays. These winners are
broadcast, so copies of frequent texts are decided where they are read. Only
the remaining rows are shuffled by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.shared import prepare, staged
from sluice.session import read_table

#: Counters kept: any digest in more than one of so many rows is found. Also the most winners ever broadcast.
COUNTERS = 512


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Candidates for frequent values of the column ``digest``, at most ``counters`` rows.

    Every value that more than ``1 / counters`` of a partition's rows carry
    survives that partition's counters; the largest merged counts are returned.
    Other values may be among them, so callers count them exactly.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[bytes, int] = {}
        for batch in batches:
            for entry in pc.value_counts(batch.column("digest")).to_pylist():
                kept[entry["values"]] = kept.get(entry["values"], 0) + entry["counts"]
            if len(kept) > counters:
                # As if one row each of counters + 1 different values were struck out, again and again.
                floor = sorted(kept.values(), reverse=True)[counters]
                kept = {k: n - floor for k, n in kept.items() if n > floor}
        yield pa.RecordBatch.from_pydict(
            {"digest": list(kept), "weight": list(kept.values())},
            pa.schema([("digest", pa.binary()), ("weight", pa.int64())]),
        )

    merged = digests.select("digest").mapInArrow(count, "digest binary, weight long")
    top = merged.groupBy("digest").agg(F.sum("weight").alias("weight")).where("weight > 1")
    return top.orderBy(F.desc("weight"), "digest").limit(counters).select("digest")


def frequent_winners(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Per frequent digest its exact number of rows and the largest ``doc_id``."""
    rows = digests.join(F.broadcast(frequent_digests(digests, counters)), "digest")
    return rows.groupBy("digest").agg(F.count("*").alias("copies"), F.max("doc_id").alias("winner"))


def _digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of the whole text; a null text counts as empty."""
    return docs.select("doc_id", _digest())


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Say for every row which row of its text stays.

    Returns ``doc_id, digest, keep_id, group_size, kept``. Texts are equal when
    their bytes are; the largest ``doc_id`` stays, and a null one only if no
    other row has the text. Where rows repeat that ``doc_id`` too, one of them
    stays. An empty table gives no rows; other columns are not looked at.
    """
    digests = staged(text_digests(docs), "digests")
    winners = F.broadcast(staged(frequent_winners(digests, counters), "winners"))
    marked = digests.join(winners, "digest", "left")
    loses = F.col("copies").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("winner"))
    settled = marked.where(loses).select(
        "doc_id", "digest", F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"), F.lit(False).alias("kept")
    )
    group = Window.partitionBy("digest")
    shuffled = marked.where(~loses).select(
        "doc_id",
        "digest",
        F.max("doc_id").over(group).alias("keep_id"),
        F.coalesce("copies", F.count("*").over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy(F.desc_nulls_last("doc_id"))) == 1).alias("kept"),
    )
    return settled.unionByName(shuffled)


def drop_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Keep one whole row of every text, by the rules of :func:`exact_duplicates`.

    All columns come back unchanged, whatever their names. Copies of frequent
    texts are removed before the shuffle.
    """
    winners = F.broadcast(staged(frequent_winners(staged(text_digests(docs), "digests"), counters), "winners"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _digest())
    left = rows.join(winners, "digest", "left").where("copies IS NULL OR doc_id <=> winner")
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id")))
    return left.withColumn("place", first).where("place = 1").select("row.*")


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays and the number of copies."""
    found = exact_duplicates(read_table(prepare(spark), data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


#: The same decisions by one window over all texts.
DUPLICATE_TEXTS_SQL = """
SELECT doc_id,
       max(doc_id) OVER w AS keep_id,
       count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW w AS (PARTITION BY coalesce(text, ''))
"""
