"""Budgets of sources, and packing against the tokenizer itself."""

import os

import numpy as np
from pyspark.sql import functions as F

from sluice.llm import mixing, packing, shared


def test_targets_stop_at_three_times_the_size():
    targets = mixing.source_targets([100, 1000, 1000, 0], [5, 2, 1, 5])
    assert targets[0] == 300 and targets[3] == 0
    assert abs(sum(targets) - 2100) < 1e-6 and abs(targets[1] - 2 * targets[2]) < 1e-6


def test_every_source_gives_its_budget(spark):
    shared.prepare(spark)
    source = F.when(F.col("id") % 7 == 0, None).when(F.col("id") % 3 == 0, "b").otherwise("a")
    text = F.when(F.col("id") % 11 == 0, None).otherwise(F.array_join(F.array_repeat(F.lit("w"), (F.col("id") % 9).cast("int")), " "))
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), text.alias("text"), source.alias("source"), F.lit(1).alias("size"))
    rows = mixing.mix_sources(docs)
    assert sorted(rows.collect()) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    by_source = rows.groupBy("target").agg(F.sum("taken").alias("taken"), F.max(F.col("taken") - 3 * F.col("size")).alias("over")).collect()
    assert len(by_source) == 3 and all(abs(r["taken"] - r["target"]) <= 1 and r["over"] <= 0 for r in by_source)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r["taken"] for r in by_source)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_budgets_hold_for_rows_without_ids_and_repeated_ones(spark):
    shared.prepare(spark)
    text = lambda i: f"text {i} " + "w " * 8  # ten words
    rows = [(None, text(i), "a" if i % 2 else "b") for i in range(1000)]  # each text once, without an id
    rows += [(7, text(0), "c")] * 1000  # one row a thousand times
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert len(found) == 3
    for row in found:
        assert abs(row["taken"] - row["target"]) <= (1 if row["source_size"] == 5000 else 1000), row
    assert mixing.mixed_documents(docs).agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r["taken"] for r in found)


ODD_TEXTS = [
    "", " ", "The the, THE. don't we'll it's", "été ́x ≠ a̸", "a\x1cb c\x85d\xa0e f", "<|endoftext|> a<|startoftext|>b",
    "Straße ÀÉÎ µ ª ×÷ x×y", "word.— word…, 12,345.67 a1b2", "日本語 のテキスト 🙂🙂, ok", "İstanbul ΣΑΣ ς ŉ", "&&&*** a|b # $ x_y", "w" * 5000,
]


def test_ids_are_those_of_the_tokenizer():
    words = packing.WordTokenizer(packing.TOKENIZER_FILE, cached_words=20)
    for texts in (ODD_TEXTS, ODD_TEXTS[::-1]):
        want = [e.ids for e in words.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(x, "<u4").tolist() for x in words.encode(texts)] == want


def test_sequences_are_tight_and_whole():
    rng = np.random.default_rng(5)
    for lengths in (rng.integers(1, 2049, 3000), rng.integers(600, 1100, 500), np.full(9, 700), np.array([2048]), np.zeros(0, int)):
        sequence, offset = packing.best_two_fit(lengths, 2048)
        order = np.lexsort((offset, sequence))
        at, number = 0, -1
        for i in order:
            at = at if sequence[i] == number else 0
            number = sequence[i]
            assert offset[i] == at
            at += lengths[i]
            assert at <= 2048
    sequence, _ = packing.best_two_fit(lengths := rng.integers(1, 900, 5000), 2048)
    assert sequence.max() + 1 <= np.ceil(lengths.sum() / 2048) + 1


def test_packed_sequences_hold_every_document(spark):
    shared.prepare(spark)
    assert os.environ["TOKENIZER_DIR"]
    texts = [None, "", "a b c", "a b c", "long text " * 3000, *ODD_TEXTS]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    places = packing.pack_documents(docs)
    assert places.agg(F.countDistinct("doc_id")).first()[0] == len(texts)
    assert packing.packed_sequences(docs).agg(F.sum(F.octet_length("ids"))).first()[0] == 4 * places.agg(F.sum("length")).first()[0]
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_sequences_of_a_mix_hold_its_copies(spark):
    shared.prepare(spark)
    rows = [(i if i < 30 else 7, f"number {i} " * (1 + 90 * (i % 9)), "small" if i % 4 == 0 else "large") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = shared.staged(mixing.mixed_documents(docs), "mixed")
    texts = [(r["doc_id"], r["text"]) for r in mixed.collect()]
    assert len(texts) > len(set(texts))  # a small source repeats
    encode = packing.WordTokenizer(packing.TOKENIZER_FILE).tokenizer.encode
    want = {}
    for doc_id, text in texts:
        ids = [*encode(text, add_special_tokens=False).ids, packing.END_ID]
        for at in range(0, len(ids), 2048):
            piece = (doc_id, tuple(ids[at : at + 2048]))
            want[piece] = want.get(piece, 0) + 1
    sequences = packing.packed_sequences(mixed).collect()
    assert max(len(r["ids"]) for r in sequences) <= 4 * 2048
    assert sum(len(r["ids"]) for r in sequences) == 4 * sum(len(ids) * n for (_, ids), n in want.items())
    for row in sequences:
        ids = tuple(np.frombuffer(row["ids"], "<u4").tolist())
        for doc_id in row["doc_ids"]:
            end = next(e for e in range(1, len(ids) + 1) if want.get((doc_id, ids[:e])))
            want[doc_id, ids[:end]] -= 1
            ids = ids[end:]
        assert not ids
    assert not any(want.values())


def test_packed_pieces_hold_the_tokens_of_their_documents(spark):
    shared.prepare(spark)
    texts = ["a b c", None, "long text " * 3000, *ODD_TEXTS]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encode = packing.WordTokenizer(packing.TOKENIZER_FILE).tokenizer.encode
    found, filled = {}, {}
    for r in sorted(packing.pack_documents(docs).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        filled[r.sequence_id] = r.offset + r.length
        found[r.doc_id, r.start] = np.frombuffer(r.ids, "<u4").tolist()
    for i, text in enumerate(texts):
        ids = [x for (doc_id, _), part in sorted(found.items()) if doc_id == i for x in part]
        assert ids == [*encode(text or "", add_special_tokens=False).ids, packing.END_ID]
