"""Mix sources to target weights: every source gives an exact number of words.

Every document gets a repeatable random key. The keys of a source are dealt
into ranges of about equal size, prefix sums over the ranges find the one in
which the source's budget runs out, and prefix sums over the sorted documents
of that range find the document. What a document gives then follows from its
own key and one row per source, so the texts themselves are never shuffled.
Sources smaller than their target repeat: whole epochs first, then the cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.shared import WORD_PATTERN, key_share, prepare, staged
from sluice.session import read_table

#: Weights of the sources in code-point order, starting again after the last.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source gives more than so many times its own size.
MOST_EPOCHS = 3
#: Documents per range of keys.
RANGE_ROWS = 5_000


def word_count(text: Column) -> Column:
    """Number of words in a text, zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_EPOCHS) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``most`` times its size.

    What a source cannot give is shared among the others by weight, again and
    again until none is above its limit.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size]
    left = float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def source_cuts(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_EPOCHS) -> DataFrame:
    """One row per source: its target, whole epochs, and where the last epoch ends.

    ``sizes`` has ``source, key, size``. The result has ``source_name,
    source_size, target, epochs, cut_key, part``: in the last epoch, documents
    before the cut give all their words, those at the cut ``part`` words each,
    later ones none. One row per source passes through the driver.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8", "surrogatepass")))
    targets = source_targets([r["size"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], most)
    plan = []
    for row, target in zip(totals, targets, strict=True):
        epochs, rest = divmod(round(target), row["size"]) if row["size"] else (0, 0)
        plan.append((row["source"], row["size"], target, epochs, rest, -(-row["rows"] // RANGE_ROWS)))
    plans = spark.createDataFrame(
        plan, "source_name string, source_size long, target double, epochs long, rest long, ranges long"
    )

    keyed = sizes.select("source", "key", "size").join(plans, F.col("source").eqNullSafe(F.col("source_name")))
    ranged = keyed.withColumn("range", F.floor(F.col("key") * F.col("ranges")))
    so_far = F.sum("words").over(Window.partitionBy("source_name").orderBy("range"))
    ends = (
        ranged.groupBy("source_name", "range", "rest")
        .agg(F.sum("size").alias("words"))
        .withColumn("upto", so_far)
        .where("rest > 0 AND upto >= rest AND upto - words < rest")
        .select(F.col("source_name").alias("s"), F.col("range").alias("r"), (F.col("upto") - F.col("words")).alias("before"))
    )
    in_order = Window.partitionBy("source_name").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        ranged.join(ends, F.col("source_name").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
        .groupBy("source_name", "key", "before", "rest")
        .agg(F.sum("size").alias("size"), F.count("*").alias("copies"))  # repeated rows share what is left for them
        .withColumn("upto", F.col("before") + F.sum("size").over(in_order))
        .where("upto >= rest AND upto - size < rest")
        .select(
            F.col("source_name").alias("c"),
            F.col("key").alias("cut_key"),
            F.floor((F.col("rest") - F.col("upto") + F.col("size")) / F.col("copies")).alias("part"),
        )
    )
    return staged(
        plans.join(cut, F.col("source_name").eqNullSafe(F.col("c")), "left").drop("c", "rest", "ranges"), "cuts"
    )


def _key() -> Column:
    """A document's place among those of its source; texts tell apart rows that repeat a ``doc_id``."""
    return key_share(F.col("doc_id"), F.xxhash64("text"))


def _last_epoch(key: Column, size: Column) -> Column:
    """Words that a document gives in the last, cut epoch."""
    at, before = key == F.col("cut_key"), key < F.col("cut_key")
    return F.when(at, F.least("part", size)).when(before, size).otherwise(F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_EPOCHS) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id, size, source_size, target, taken``. Sources are taken in
    code-point order, null last, and weighed in turn. Null and empty texts have
    size zero. Rows that repeat both ``doc_id`` and text are treated alike: at
    the cut they share what is left. An empty table gives no rows.
    """
    sizes = staged(docs.select("doc_id", "source", _key().alias("key"), word_count(F.col("text")).alias("size")), "sizes")
    cuts = source_cuts(sizes, weights, most)
    return sizes.join(cuts, F.col("source").eqNullSafe(F.col("source_name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + _last_epoch(F.col("key"), F.col("size"))).alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_EPOCHS) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, all columns kept.

    The document at a source's cut comes back once more with its first words only.
    """
    sizes = staged(docs.select("source", _key().alias("key"), word_count(F.col("text")).alias("size")), "sizes")
    cuts = source_cuts(sizes, weights, most)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", F.col("text"))
    size = word_count(F.col("text"))
    rows = rows.join(cuts, F.col("source").eqNullSafe(F.col("source_name"))).select(
        "row", "text", "epochs", size.alias("size"), _last_epoch(_key(), size).alias("last")
    )
    # Whole copies are marked -1, a cut copy by its number of words.
    whole = F.col("epochs") + F.when((F.col("last") == F.col("size")) & (F.col("size") > 0), 1).otherwise(0)
    cut = F.when((F.col("last") > 0) & (F.col("last") < F.col("size")), F.array("last")).otherwise(F.array().cast("array<long>"))
    copies = rows.select("row", "text", F.explode(F.concat(F.array_repeat(F.lit(-1).cast("long"), whole.cast("int")), cut)).alias("words"))
    pieces = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD_PATTERN}"), F.lit(0))
    first_words = F.array_join(F.slice(pieces, F.lit(1), F.greatest(F.col("words"), F.lit(1)).cast("int")), "")
    text = F.when(F.col("words") < 0, F.col("text")).otherwise(first_words)
    return copies.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, its source's target and the words the mix takes."""
    return mix_sources(read_table(prepare(spark), data_dir, "documents"))
