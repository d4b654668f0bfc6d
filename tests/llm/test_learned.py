"""Languages and quality: accuracy on rows made here."""

import numpy as np
from pyspark.sql import functions as F

from sluice.llm import language, quality, shared


def texts(rng, letters, n):
    """Made-up words of given letters."""
    return [" ".join("".join(rng.choice(list(letters), 4)) for _ in range(rng.integers(3, 40))) for _ in range(n)]


def test_languages(spark):
    shared.prepare(spark)
    rng = np.random.default_rng(2)
    rows = [(t, lang) for lang, letters in (("xa", "abcdef"), ("xb", "efghij"), ("xc", "жзийк")) for t in texts(rng, letters, 120)]
    odd = [(None, "xa"), ("", None), ("123 !?", "xb")]
    docs = spark.createDataFrame([(i, *r, "clash") for i, r in enumerate(rows + odd)], "doc_id long, text string, lang string, score string")
    model = language.fit_languages(docs.where(~shared.held_out(F.col("doc_id"))))
    found = {r["doc_id"]: r for r in language.predict_languages(docs, model).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, (_, lang) in enumerate(rows)) > 0.97 * len(rows)
    assert all(found[len(rows) + i]["lang_pred"] == "und" and found[len(rows) + i]["score"] == 0 for i in range(3))
    assert model.predict("qqqq wwww qqqq")[2]
    nothing = language.fit_languages(docs.limit(0))
    assert nothing.predict("abc") == ("und", 0.0, True)


def test_rare_languages_are_learned_among_many(spark):
    shared.prepare(spark)
    rng = np.random.default_rng(5)
    letters = [chr(0x4E00 + 40 * i) + chr(0x4E00 + 40 * i + 7) + chr(0x4E00 + 40 * i + 11) for i in range(300)]
    rows = [(f"l{i}", t) for i, own in enumerate(letters) for t in texts(rng, own, 2 if i else 40)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")
    found = language.predict_languages(docs, language.fit_languages(docs)).collect()
    assert np.mean([r["lang_pred"] == rows[r["doc_id"]][0] for r in found]) > 0.97


def test_quality_from_positive_texts_only(spark):
    shared.prepare(spark)
    rng = np.random.default_rng(4)
    good, bad = texts(rng, "abcdefghij", 700), [t.replace(" ", "### ").upper() for t in texts(rng, "abcdefghij", 300)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate([*good, *bad, None, ""])], "doc_id long, text string, predicted int")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 700, 2)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in quality.score_documents(docs, labels).collect()}
    assert np.mean([rows[i]["predicted"] for i in range(700)]) > 0.95
    assert np.mean([rows[i]["predicted"] for i in range(700, 1000)]) < 0.1
    assert abs(rows[1000]["score"] - rows[1001]["score"]) < 1e-9 and 0 <= rows[1000]["score"] <= 1
    assert quality.keep_good_documents(docs, labels.limit(0)).count() == docs.count()
