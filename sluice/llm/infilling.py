"""Fill-in-the-middle training texts: a document with its middle moved to the end.

A model that reads the start and the end of a document first learns to write
what belongs between them. Two cuts per document follow from its ``doc_id``.
They become counted, possessive quantifiers of a pattern made for that row, so
one match captures the three parts and puts them in their new order. Everything
runs inside Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.shared import prepare
from sluice.session import read_table

#: Marks before the start, the end and the middle of a document. Texts that hold one of them stay as they are.
START, END, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents so many are rearranged, and of 100 of those so many have their end first.
REARRANGED, END_FIRST = 90, 20
#: Code points counted at a time, from the most down to one.
_STRIDES = (4096, 64, 1)


def code_points(text: Column) -> Column:
    """Number of code points in a text.

    ``regexp_count`` holds all its matches at once, so long stretches are
    counted first and only what they leave is counted in smaller ones.
    """
    total = F.lit(0).cast("long")
    for stride in _STRIDES:
        stretch = F.lit(f"(?s).{{{stride}}}+")
        total = total + F.regexp_count(text, stretch) * stride
        text = F.regexp_replace(text, stretch, F.lit(""))
    return total


def _draws(doc_id: Column, epoch: int) -> list[Column]:
    """Four repeatable numbers below 2 ** 32 for every document and epoch."""
    digest = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def rearrange_documents(
    docs: DataFrame, epoch: int = 1, rearranged: int = REARRANGED, end_first: int = END_FIRST
) -> DataFrame:
    """Move the middle of documents to their end.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``. ``n`` counts
    code points. ``form`` is ``plain`` for a text left as it is, ``psm`` for
    start, end, middle and ``spm`` for end, start, middle. Another ``epoch``
    cuts the same documents elsewhere. Null counts as an empty text, and empty
    texts are plain. Rows that repeat a ``doc_id`` are cut by the same draws, as
    are all rows without one. An empty table gives no rows; other columns are
    not looked at.
    """
    text = F.coalesce("text", F.lit(""))
    first, second, third, fourth = _draws(F.col("doc_id"), epoch)
    marked = F.contains("text", F.lit(START)) | F.contains("text", F.lit(END)) | F.contains("text", F.lit(MIDDLE))
    rows = (
        docs.select("doc_id", text.alias("text"))
        .withColumn("n", code_points(F.col("text")))
        .select(
            "doc_id",
            "text",
            "n",
            F.least(first % (F.col("n") + 1), second % (F.col("n") + 1)).alias("a"),
            F.greatest(first % (F.col("n") + 1), second % (F.col("n") + 1)).alias("b"),
            F.when((F.col("n") == 0) | marked | (third % 100 >= rearranged), "plain")
            .when(fourth % 100 < end_first, "spm")
            .otherwise("psm")
            .alias("form"),
        )
    )
    parts = F.concat(F.lit(r"(?s)\A(.{"), "a", F.lit("}+)(.{"), F.col("b") - F.col("a"), F.lit(r"}+)(.*+)\z"))
    order = F.when(F.col("form") == "psm", f"{START}$1{END}$3{MIDDLE}$2").otherwise(f"{END}$3{START}$1{MIDDLE}$2")
    moved = F.col("form") != "plain"
    return rows.select(
        "doc_id",
        "n",
        "form",
        F.when(moved, F.col("a")).alias("prefix_chars"),
        F.when(moved, F.col("b") - F.col("a")).alias("middle_chars"),
        F.when(moved, F.regexp_replace("text", parts, order)).otherwise(F.col("text")).alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output was made from. It holds no mark itself, so the first of each mark is the right one."""
    pattern = lambda first, second: F.lit(rf"(?s)\A{first}(.*?){second}(.*?){MIDDLE}(.*+)\z")
    return (
        F.when(form == "psm", F.regexp_replace(output, pattern(START, END), F.lit("$1$3$2")))
        .when(form == "spm", F.regexp_replace(output, pattern(END, START), F.lit("$2$3$1")))
        .otherwise(output)
    )


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut, with digests of the new text and of the text rebuilt from it."""
    rows = rearrange_documents(read_table(prepare(spark), data_dir, "documents"))
    return rows.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
