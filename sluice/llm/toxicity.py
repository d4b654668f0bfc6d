"""Toxicity by a factorization machine over hashed terms.

Every term has a weight and a few factors. A text's score adds the weights of
its terms and, for every two terms, the product of their factors, so it can
tell an insult aimed at a group from insults among friends and from news about
that group, which no sum of single weights can. Terms are words and the first
letters of words, so that inflected forms count as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.shared import key_share, prepare
from sluice.session import read_table

#: Most labelled texts of each kind, toxic and not, that one model is fitted to.
SAMPLE_ROWS = 8_000
#: From this score on a text counts as toxic.
TOXIC_SCORE = 0.7
#: Hashed places of terms, as a power of two, and factors per term.
PLACE_BITS, FACTORS = 20, 4
#: Terms are the first bytes of a word, from so many to so many; shorter words are terms as a whole.
SHORTEST, LONGEST = 3, 8
#: Labelled texts that must hold a term before it gets a weight, and before it gets factors.
LEAST_TEXTS, LEAST_FACTOR_TEXTS = 8, 20

#: Letters outside ASCII, a-z and digits make words; all else separates them.
_WORDS = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else 32 for c in range(256))


def terms(text: str | None) -> np.ndarray:
    """Hashed places of the different terms of a whole text, in ascending order."""
    raw = (text or "").lower().encode("utf-8", "surrogatepass").translate(_WORDS)
    codes = np.frombuffer(b" " + raw + b" " * LONGEST, np.uint8)
    at = np.flatnonzero((codes[1:] != 32) & (codes[:-1] == 32)) + 1
    packed, found = np.zeros(len(at), np.uint64), []
    for length in range(1, LONGEST + 1):
        packed = (packed << np.uint64(8)) | codes[at + length - 1]
        ends = codes[at + length] == 32
        found.append(packed if length >= SHORTEST else packed[ends])
        at, packed = at[~ends], packed[~ends]
    places = (np.concatenate(found) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PLACE_BITS)
    places = np.sort(places.astype(np.int32))
    return places[np.diff(places, prepend=-1) > 0]


@dataclass
class FactorizationMachine:
    """Bias, a weight for every place and factors for every place."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logit(self, places: np.ndarray) -> float:
        """Sum of all weights and of all products of two terms' factors."""
        own = self.factors[places]
        pairs = (own.sum(axis=0) ** 2).sum() - (own**2).sum()
        return float(self.bias + self.weights[places].sum() + pairs / 2)

    def score(self, text: str | None) -> float:
        """Chance that a text is toxic, from 0 to 1."""
        return float(1 / (1 + np.exp(-np.clip(self.logit(terms(text)), -30, 30))))


def fit_machine(
    texts: list[np.ndarray],
    toxic: np.ndarray,
    toxic_weight: float = 5.0,
    epochs: int = 12,
    rate: float = 0.1,
    factor_rate: float = 0.1,
    shrink: float = 2e-3,
    batch: int = 128,
) -> FactorizationMachine:
    """Learn from the terms of texts by adaptive gradient steps that shrink weights of little use to zero.

    Weights come first; after a third of the epochs factors learn what they leave unexplained.
    """
    rng = np.random.default_rng(11)
    seen = np.bincount(np.concatenate(texts), minlength=1 << PLACE_BITS)
    used = np.flatnonzero(seen >= min(LEAST_TEXTS, 1 + len(texts) // 50))
    place = np.full(1 << PLACE_BITS, -1)
    place[used] = np.arange(len(used))
    texts = [found[found >= 0] for found in (place[t] for t in texts)]
    paired = (seen[used] >= LEAST_FACTOR_TEXTS)[:, None]
    weights, factors = np.zeros(len(used)), rng.normal(0, 0.01, (len(used), FACTORS)) * paired
    weight_steps, factor_steps, bias_steps = np.full(len(used), 1e-4), np.ones((len(used), FACTORS)), 1e-4
    bias, sizes = float(np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5))), np.array([len(t) for t in texts])
    for epoch in range(epochs):
        order, step = rng.permutation(len(texts)), rate * (1 - epoch / epochs)
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            n, term, row = len(rows), np.concatenate([texts[i] for i in rows]), np.repeat(np.arange(len(rows)), sizes[rows])
            logit = bias + np.bincount(row, weights[term], n)
            if pairs := epoch >= epochs / 3:
                own = factors[term]
                total = np.stack([np.bincount(row, own[:, j], n) for j in range(FACTORS)], axis=1)
                logit += ((total**2).sum(axis=1) - np.bincount(row, (own**2).sum(axis=1), n)) / 2
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic[rows]) * np.where(toxic[rows], toxic_weight, 1) / n
            there, turn = np.unique(term, return_inverse=True)
            slope = np.bincount(turn, error[row], len(there))
            bias_steps += error.sum() ** 2
            bias -= step * error.sum() / np.sqrt(bias_steps)
            weight_steps[there] += slope**2
            size = step / np.sqrt(weight_steps[there])
            moved = weights[there] - size * slope
            weights[there] = np.sign(moved) * np.maximum(np.abs(moved) - size * shrink, 0)
            if pairs:
                slopes = np.stack([np.bincount(turn, error[row] * (total[row, j] - own[:, j]), len(there)) for j in range(FACTORS)], axis=1)
                factor_steps[there] += slopes**2
                factors[there] -= factor_rate * slopes / np.sqrt(factor_steps[there]) * paired[there]
    all_weights, all_factors = np.zeros(1 << PLACE_BITS, np.float32), np.zeros((1 << PLACE_BITS, FACTORS), np.float32)
    all_weights[used], all_factors[used] = weights, factors
    return FactorizationMachine(bias, all_weights, all_factors)


def best_cut(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The logit that parts toxic texts from others with the best balance of precision and recall."""
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum(toxic[order])
    last = int((2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())).argmax())
    return float(logits[order[last : last + 2]].mean())


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine | None:
    """Fit a model to the texts of ``docs`` that ``labels`` marks by ``doc_id`` and ``toxic`` (0 or 1).

    About ``sample_rows`` texts of each kind are used, picked by hash of
    ``doc_id`` before any text is read. A fifth of them is kept apart to find
    the cut between the kinds, which gets the score ``TOXIC_SCORE``. Without
    texts of both kinds there is nothing to learn and the result is none.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    rows = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, sample_rows / max(1, rows.get(1, 0))).otherwise(sample_rows / max(1, rows.get(0, 0)))
    picked = known.where(key_share(F.col("doc_id"), F.lit("toxic")) < share).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"), (key_share(F.col("doc_id"), F.lit("cut")) < 0.2).alias("apart")
    )
    # The sample is bounded, so it goes to the texts and not the other way round.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked.distinct()), "doc_id").select("text", "toxic", "apart")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([terms(text.as_py()).tobytes() for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("apart"), made], ["toxic", "apart", "terms"])

    found = sample.mapInArrow(measure, "toxic int, apart boolean, terms binary").toArrow()
    found = sorted(zip(*(found[c].to_pylist() for c in ("terms", "toxic", "apart")), strict=True))  # alike in whatever order tasks end
    texts, toxic = [np.frombuffer(t, np.int32) for t, _, _ in found], np.array([t == 1 for _, t, _ in found], bool)
    apart = np.array([a for _, _, a in found], bool)
    if len({*toxic[~apart]}) < 2:
        return None
    model = fit_machine([t for t, a in zip(texts, apart, strict=True) if not a], toxic[~apart])
    if toxic[apart].any():
        logits = np.array([model.logit(t) for t, a in zip(texts, apart, strict=True) if a])
        model.bias += float(np.log(TOXIC_SCORE / (1 - TOXIC_SCORE))) - best_cut(logits, toxic[apart])
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine | None) -> DataFrame:
    """``doc_id, score, predicted`` for every row, from its whole text alone.

    Null and empty texts have no terms and get the score of the bias. Without a
    model every text scores 0. Repeated rows score alike; an empty table gives
    no rows, and other columns are not looked at.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [held.value.score(text.as_py()) if held.value else 0.0 for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels of two thirds of them."""
    docs = read_table(prepare(spark), data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    found = score_toxicity(docs, fit_toxicity(docs, labels))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
