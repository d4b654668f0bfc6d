"""All stages of the pipeline on documents made up for the test."""

import numpy as np

import corpus_pipeline
from sluice.llm.packing import packed_sequences
from sluice.llm.shared import staged
from test_learned import texts


def test_all_stages(spark, tmp_path):
    rng = np.random.default_rng(14)
    good, bad = texts(rng, "abcdefghij", 400), [t.replace(" ", "### ").upper() for t in texts(rng, "abcdefghij", 150)]
    good[::10] = [" ".join(texts(rng, "abcdefghij", 200)) for _ in range(40)]
    rows = [*good, *bad, *good[:50], good[70] + " abcd", good[61]]
    docs = spark.createDataFrame([(i, t, "en", "one", len(t)) for i, t in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
        kept.append(docs.select("doc_id", *[c for c in ("text",) if c in docs.columns]))
    by_stage = [{r["doc_id"] for r in part.select("doc_id").collect()} for part in kept]
    quality, exact, near, mixed, packed = by_stage
    assert len(quality & set(range(400))) > 390 and len(quality & set(range(400, 550))) < 10 and {70, 600, 601} <= quality
    last = {}
    for i in sorted(quality):
        last[rows[i]] = i
    assert exact == set(last.values())
    assert near <= exact and 600 not in near and 70 in near and len(near) > len(exact) - 5
    # One source gives all its words once.
    assert mixed == near == packed and kept[3].count() == len(near)
    assert sum(len(r["doc_ids"]) for r in packed_sequences(kept[3]).collect()) == docs.count()
