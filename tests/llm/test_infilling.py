"""Fill-in-the-middle texts against plain slicing."""

import hashlib

from pyspark.sql import functions as F

from sluice.llm import infilling, shared

TEXTS = [
    None, "", "a", "ab\ncd\r\n", "é \U0001f642\U0001f642 x", "has <P> inside", "ends with <", "S> starts oddly", "$1 \\ $2 {3}",
    "x" * 4096, "y\n" * 4100, "\U0001f642" * 9001, "<S", "<<M", "long text " * 60_000,
]


def slow(doc_id, text):
    """The same cuts with Python strings."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    start, middle, end = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{end}<P>{start}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{start}<S>{end}<M>{middle}"


def test_cuts_match_slicing_and_texts_come_back(spark):
    shared.prepare(spark)
    rows = [(None if i == 40 else i, TEXTS[i % len(TEXTS)], "clash", 7) for i in range(10 * len(TEXTS))] + [(3, "ab\ncd\r\n", "x", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    made = infilling.rearrange_documents(docs).withColumn("back", infilling.restored_text(F.col("output"), F.col("form")))
    found = sorted((tuple(r) for r in made.collect()), key=repr)
    assert found == sorted(((i, *slow(i, t), t or "") for i, t, *_ in rows), key=repr)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    assert infilling.rearrange_documents(docs.limit(0)).count() == 0


def test_other_epochs_cut_elsewhere(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("some words in a row").alias("text"))
    cuts = [[r["prefix_chars"] for r in infilling.rearrange_documents(docs, epoch, rearranged=100).orderBy("doc_id").collect()] for epoch in (1, 2)]
    assert cuts[0] != cuts[1] and None not in cuts[0]
