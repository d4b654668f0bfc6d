"""The Merkle manifest against trees built one node at a time."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import manifest, shared

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def slow_leaf(*values):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def slow_tree(leaves):
    """Root, and for every leaf the steps up to it."""
    ways, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i : i + 3] for i in range(0, len(level), 3)]
        for way, place in zip(ways, places, strict=True):
            run = runs[place // 3]
            way.append((run[: place % 3], run[place % 3 + 1 :]))
        places, level = [p // 3 for p in places], [H(*run) for run in runs]
    return level[0], ways


def slow_proofs(docs, changed):
    """The expected rows for documents as tuples of fields; ``changed`` gives the text that is checked."""
    by_source = {}
    for row in docs:
        by_source.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, slow_leaf(*row), slow_leaf(*row[:4], changed(row)), row))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [slow_tree([leaf for _, _, leaf, _, _ in sorted(by_source[name], key=lambda r: r[:4])]) for name in names]
    root, tops = slow_tree([tree[0] for tree in trees])
    found = []
    for name, (subroot, ways), top in zip(names, trees, tops, strict=True):
        for (_, _, leaf, digest, row), way in zip(sorted(by_source[name], key=lambda r: r[:4]), ways, strict=True):
            siblings = ""
            for before, after in way + top:
                siblings += "".join(before + after)
                digest = H(*before, digest, *after)
            found.append((row[0], leaf, subroot, root, siblings, digest, digest == root))
    return sorted(found, key=repr)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 9, 10, 27, 28, 100, 243])
def test_positions_are_those_of_a_postorder(size):
    order = []

    def visit(level, index):
        if level:
            below = -(-size // 3 ** (level - 1))
            for child in range(3 * index, min(3 * index + 3, below)):
                visit(level - 1, child)
        order.append((level, index))

    visit(manifest.height(size), 0)
    assert [int(manifest.positions(level, np.array([index]), size)[0]) for level, index in order] == list(range(len(order)))


TEXTS = [None, "", "one line", "two\nlines", "é\n🙂\n", "-", "4:text"]


def fields(n):
    """Documents of sources with one row, few rows and most of all rows; ids are null or repeat at times."""
    source = lambda i: None if i % 11 == 0 else ["hot", "hot", "a", "É", "z"][i % 5] if i != 7 else "single"
    rows = [(i * 7 % 1000, source(i), None if i % 3 else "en", None if i % 4 == 0 else i, TEXTS[i % 7]) for i in range(n)]
    return [*rows, (None, "a", None, None, None), (None, "a", None, None, "x"), (5, "a", "en", 1, "y"), (5, "a", "en", 1, "y")]


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_match_trees_built_by_hand(spark, levels):
    shared.prepare(spark)
    rows = fields(300)
    docs = spark.createDataFrame([(*r, "clash", 3) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, digest string, tree int")
    odd = F.coalesce(F.col("doc_id") % 2 == 1, F.lit(False))
    leaves = manifest.document_leaves(docs, F.when(odd, F.translate("text", "\n", "")).otherwise(F.col("text")))
    found = manifest.verify_documents(manifest.build_manifest(leaves, levels)).collect()
    want = slow_proofs(rows, lambda r: r[4].replace("\n", "") if r[4] is not None and (r[0] or 0) % 2 else r[4])
    assert sorted((tuple(r) for r in found), key=repr) == want
    assert {r["verified"] for r in found} == {True, False}


def test_log_is_whole_and_in_order(spark):
    shared.prepare(spark)
    leaves = manifest.document_leaves(spark.range(100).selectExpr("id AS doc_id", "'s' AS source", "'' AS lang", "1 AS n_chars", "'t' AS text"))
    log = manifest.build_manifest(leaves, 2).log.orderBy("position").collect()
    assert [r["position"] for r in log] == list(range(100 + 34 + 12 + 4 + 2 + 1))


def test_one_document_and_none(spark):
    shared.prepare(spark)
    docs = spark.createDataFrame([(1, None, None, None, "t")], "doc_id long, source string, lang string, n_chars long, text string")
    row = manifest.verify_documents(manifest.build_manifest(manifest.document_leaves(docs))).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["siblings"] == "" and row["verified"]
    assert manifest.verify_documents(manifest.build_manifest(manifest.document_leaves(docs.limit(0)))).count() == 0


def test_job_checks_half_of_the_documents_without_line_ends(spark, sf_tiny):
    found = {r["doc_id"]: r for r in manifest.document_manifest(spark, sf_tiny).collect()}
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()
    assert len(found) == len(docs)
    for doc in docs:
        broken = zlib.crc32(str(doc["doc_id"]).encode()) % 2 == 0 and "\n" in (doc["text"] or "")
        assert found[doc["doc_id"]]["verified"] != broken
