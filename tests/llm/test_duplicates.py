"""Exact and near duplicates against brute force."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sluice.llm import exact, shared, simhash

DOCS = "doc_id long, text string, digest string, copies int"


def odd_documents(spark):
    rows = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "a"), (5, "a"), (None, "b"), (7, "b"), (None, "c"), (8, "x " * 50_000)]
    return spark.createDataFrame([(*row, "clash", 9) for row in rows], DOCS)


def test_one_row_of_every_text_stays(spark):
    shared.prepare(spark)
    for counters in (1, 512):
        found = exact.exact_duplicates(odd_documents(spark), counters).collect()
        assert len(found) == 10
        kept = sorted((r["keep_id"] or -1, r["group_size"]) for r in found if r["kept"])
        assert kept == [(-1, 1), (4, 2), (5, 4), (7, 2), (8, 1)]
        rows = exact.drop_exact_duplicates(odd_documents(spark), counters)
        assert rows.columns == ["doc_id", "text", "digest", "copies"]
        assert sorted((r["doc_id"] or -1) for r in rows.collect()) == [-1, 4, 5, 7, 8]


def test_frequent_texts_are_found(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).cast("binary").alias("digest"))
    assert b"hot" in {bytes(r["digest"]) for r in exact.frequent_digests(rows, 16).collect()}


def test_empty_tables(spark):
    empty = odd_documents(spark).limit(0)
    assert exact.exact_duplicates(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t", "One", "one two", "É Über A b C", "a b c d\x0be\xa0f a b c", "x y z " * 400])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_one_document_of_each_near_group_stays(spark):
    shared.prepare(spark)
    text = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, text), (3, text + " end"), (9, "another text entirely"), (9, text), (None, text), (None, None), (2, ""), (8, None), (3, text + " end")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, content string, fingerprint int")
    marks = [slow_fingerprint(t) for _, t in rows]
    near = lambda i: [j for j in range(len(rows)) if (marks[i] ^ marks[j]).bit_count() <= 2]
    stay = [r for i, r in enumerate(rows) if r[0] is None or r[0] == min(rows[j][0] for j in near(i) if rows[j][0] is not None)]
    assert (9, "another text entirely") in stay and (9, text) not in stay
    found = simhash.drop_near_duplicates(docs)
    assert found.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=repr) == sorted(stay, key=repr)


def near_codes(n=3000):
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 1 << 63, n, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, n // 3).astype(np.uint64)
    return np.unique(np.concatenate([codes, codes[: n // 3] ^ flips]))


def test_index_finds_every_pair():
    codes = near_codes(900)
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    codes = codes[np.argsort(rank)]
    a, b = simhash.GrayIndex(codes).search(codes, 2)
    want = np.nonzero(np.bitwise_count(codes[:, None] ^ codes[None]) <= 2)
    assert sorted(zip(a.tolist(), b.tolist(), strict=True)) == sorted(zip(*(x.tolist() for x in want), strict=True))


def test_links_across_blocks(spark):
    shared.prepare(spark)
    codes = near_codes()
    table = spark.createDataFrame(list(enumerate(codes.view(np.int64).tolist())), "id long, fingerprint long")
    groups = {r["node"]: r["group"] for r in shared.linked_groups(simhash.fingerprint_links(table, 2, block_rows=500)).collect()}
    a, b = np.nonzero(np.bitwise_count(codes[:, None] ^ codes[None]) <= 2)
    low = simhash._lowest_linked(len(codes), a, b)
    assert groups == {i: int(x) for i, x in enumerate(low) if i != x}


def test_groups_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["group"] for r in shared.linked_groups(links).collect()} == {0}
