"""What the corpus operators share: session set-up, staged tables, folds and groups of linked rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import prepare_session, scratch_dir

#: White space that separates words: space and the characters 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Rows per Arrow batch. Documents can be long, so a batch holds few of them.
ROWS_PER_BATCH = "512"


def prepare(spark: SparkSession) -> SparkSession:
    """Settings of the corpus operators: those of every job, and small Arrow batches."""
    prepare_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows once below the shared checkpoint folder and read them back.

    It ends the lineage where a costly pass over the texts has left a small
    table: a lost executor then costs a read of that table, not another pass.
    """
    path = f"{scratch_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def key_share(*columns: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) made from a row's key."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit("order")), 11).cast("double") / float(1 << 53)


def linked_groups(links: DataFrame) -> DataFrame:
    """Group nodes joined by links: ``(a, b)`` in, ``(node, group)`` out.

    ``group`` is the smallest node that links lead to. Only nodes that are not
    the smallest of their group are returned. Every round hangs each node below
    its smallest neighbour (alternating stars), so the number of rounds follows
    the logarithm of the longest chain, and only aggregates and joins move rows.
    """
    edges = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "links",
    )
    before = None
    while True:
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if after == before or after[0] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("group"))
        before = after
        lowest = edges.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("below"))
        larger = edges.join(lowest, "lo", "left").select("hi", F.coalesce("below", "lo").alias("lo")).distinct()
        least = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        smaller = larger.join(least, "hi").select(
            F.explode(
                F.array(
                    F.struct(F.col("hi").alias("hi"), F.col("least").alias("lo")),
                    F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")),
                )
            ).alias("edge")
        )
        edges = staged(smaller.select("edge.*").where("hi <> lo").distinct(), "links")
