"""The factorization machine on words made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from sluice.llm import shared, toxicity

INSULTS, GROUPS = ["snarkoid", "blethering", "numpkin"], ["zorbians", "quellites", "marnish"]


def made_texts(n, kinds=(0, 1, 2, 3)):
    """Plain texts, several insults, several groups, and one of each: only the last kind is toxic."""
    rng = np.random.default_rng(3)
    kinds = rng.choice(kinds, n)
    for kind in kinds:
        words = [f"w{i}" for i in rng.zipf(1.3, 60) % 3000]
        words += [[], list(rng.choice(INSULTS, 3)), list(rng.choice(GROUPS, 3)), [rng.choice(INSULTS), rng.choice(GROUPS)]][kind]
        yield " ".join(rng.permutation(words)), kind == 3


def test_pairs_of_terms_tell_what_single_weights_cannot():
    texts, toxic = zip(*made_texts(4000), strict=True)
    found, toxic = [toxicity.terms(t) for t in texts], np.array(toxic)

    def accuracy(**settings):
        model = toxicity.fit_machine(found[:3000], toxic[:3000], **settings)
        logits = np.array([model.logit(t) for t in found[3000:]])
        return ((logits > toxicity.best_cut(logits, toxic[3000:])) == toxic[3000:]).mean()

    assert 1 - accuracy(epochs=20) < 0.02 < 0.05 < 1 - accuracy(epochs=20, factor_rate=0)


def test_terms():
    assert len(toxicity.terms(None)) == len(toxicity.terms("")) == len(toxicity.terms(" .!\n")) == 0
    assert np.array_equal(toxicity.terms("Idiot, idiot"), toxicity.terms("IDIOT"))
    assert len(toxicity.terms("ab")) == 1 and len(toxicity.terms("abc")) == 1 and len(toxicity.terms("abcdefghijk")) == 6
    assert np.isin(toxicity.terms("été"), toxicity.terms("un étés long " * 100_000)).any()


def slow_logit(model, places):
    pairs = sum(model.factors[a] @ model.factors[b] for i, a in enumerate(places) for b in places[:i])
    return model.bias + sum(model.weights[a] for a in places) + pairs


def test_logit_is_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    model = toxicity.FactorizationMachine(0.5, rng.standard_normal(1 << toxicity.PLACE_BITS), rng.standard_normal((1 << toxicity.PLACE_BITS, 4)))
    places = toxicity.terms("a few words of a text")
    assert abs(model.logit(places) - slow_logit(model, places)) < 1e-6


def test_documents_are_scored_by_their_text(spark):
    shared.prepare(spark)
    rows = [(i, text, int(toxic), "clash") for i, (text, toxic) in enumerate(made_texts(2500, (0, 3)))]
    docs = spark.createDataFrame([*rows, (None, None, None, ""), (9001, "", None, ""), (0, *rows[0][1:])], "doc_id long, text string, toxic int, score string")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 2000"))
    found = toxicity.score_toxicity(docs, model).collect()
    assert len(found) == 2503 and all(0 <= r["score"] <= 1 for r in found)
    by_id = {r["doc_id"]: r["predicted"] for r in found}
    assert np.mean([by_id[i] == toxic for i, _, toxic, _ in rows[2000:]]) > 0.95
    assert by_id[None] == by_id[9001] == 0
    # Labels of one kind only teach nothing.
    assert toxicity.fit_toxicity(docs, docs.where("toxic = 0")) is None
    assert toxicity.fit_toxicity(docs, docs.limit(0)) is None
    assert toxicity.score_toxicity(docs, None).agg(F.max("score")).first()[0] == 0
