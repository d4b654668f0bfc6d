"""A quality classifier from trusted good texts and unlabelled ones.

Positive-unlabelled learning: no text is trusted to be bad. The risk over bad
texts is what unlabelled texts cost when called bad, less the share that good
ones among them cost, by the class prior. That difference cannot be negative in
truth, so a training step that finds it below zero climbs back instead of
fitting noise (the non-negative unbiased risk).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.shared import held_out, key_share, prepare, staged
from sluice.session import read_table

#: Most trusted positives and most unlabelled texts that one model is fitted to.
SAMPLE_ROWS = 6_000
#: From this score on a text counts as good.
GOOD_SCORE = 0.3
#: Places of the hashed byte classes and of the other features.
FEATURES = 96 + 32 + 8


def features(text: str | None) -> np.ndarray:
    """Shape of a whole text: which characters it uses and how much repeats.

    An empty or null text gives zeros.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    out = np.zeros(FEATURES, np.float32)
    words = raw.split()
    if not words:
        return out
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    kept = seen[33:127].sum() + seen[192:].sum()
    out[:96] = np.sqrt(seen[32:128] / max(1, kept))
    out[96:128] = np.sqrt(seen[192:].reshape(32, 2).sum(axis=1) / max(1, kept))
    n, lines = len(words), [x for x in raw.split(b"\n") if x.strip()]
    lengths = np.fromiter(map(len, words), np.int64, n)
    out[128:] = (
        np.log(len(set(words))) / np.log(n + 1),
        len(set(lines)) / len(lines),
        np.log1p(n) / 10,
        lengths.mean() / 10,
        lengths.std() / 10,
        seen[65:91].sum() / max(1, seen[65:91].sum() + seen[97:123].sum()),
        (seen[33:48].sum() + seen[58:65].sum() + seen[91:97].sum() + seen[123:127].sum()) / n,
        seen[48:58].sum() / n,
    )
    return out


def with_squares(rows: np.ndarray) -> np.ndarray:
    """Features, their squares and a constant, so that a linear model can bound a feature on both sides."""
    return np.concatenate([rows, rows**2, np.ones((len(rows), 1), rows.dtype)], axis=1)


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, rate: float = 0.01, decay: float = 1e-4
) -> np.ndarray:
    """Weights of a logistic model by the non-negative risk estimate."""
    rng = np.random.default_rng(7)
    weights, mean, square = (np.zeros(positive.shape[1]) for _ in range(3))
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p = positive[rng.integers(len(positive), size=512)]
        u = unlabelled[rng.integers(len(unlabelled), size=1024)]
        at_p, at_u = p @ weights, u @ weights
        slope_good = -(sigmoid(-at_p) @ p) / len(p)  # calling good texts good
        slope_bad = (sigmoid(at_u) @ u) / len(u) - prior * (sigmoid(at_p) @ p) / len(p)  # calling the rest bad
        risk_bad = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        slope = prior * slope_good + slope_bad if risk_bad >= 0 else -slope_bad
        slope = slope + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def prior_cuts(positive: np.ndarray, kept: float = 0.5) -> np.ndarray:
    """Scores that shares of the good texts from all down to ``kept`` reach."""
    return np.quantile(positive, np.linspace(0, 1 - kept, 21))


def class_prior(positive: np.ndarray, reached: np.ndarray, cuts: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from the scores of a first model.

    Above a score that bad texts do not reach, unlabelled texts are as frequent
    as good ones times that share; so it is the lowest ratio of the two over all
    ``cuts``. ``reached`` has the share of unlabelled texts that reach each.
    """
    ratios = reached / np.maximum([(positive >= c).mean() for c in cuts], 1e-9)
    return float(np.clip(ratios.min(), 0.05, 0.99))


@dataclass
class QualityModel:
    """Scaling of the features and the weights of the logistic model over them."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    prior: float = 0.5

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return with_squares(np.clip((rows - self.mean) / self.spread, -8, 8))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Chance that each text is good, from 0 to 1."""
        if not texts:
            return np.zeros(0)
        at = self.scaled(np.stack([features(text) for text in texts])) @ self.weights
        return 1 / (1 + np.exp(-np.clip(at, -30, 30)))


def _stacked(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array([np.frombuffer(row, np.float32) for row in column.to_pylist()], np.float64).reshape(-1, FEATURES)


def _sums(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up ``measure`` over the features of all rows; each task sends one total per place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [measure(_stacked(batch.column("features"))) for batch in batches if len(batch)]
        if totals:
            total = np.sum(totals, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    found = rows.select("features").mapInArrow(run, "place long, total double")
    # Rounded, as tasks may end in any order and sums of doubles depend on it.
    return np.array([float(f"{r[1]:.9g}") for r in found.groupBy("place").agg(F.sum("total")).orderBy("place").collect()])


def fit_quality(docs: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit a model to texts trusted to be good and to any texts.

    ``trusted`` has the ``doc_id`` of good texts among ``docs``. The scaling of
    the features and the class prior follow from all texts; weights are fitted
    to about ``sample_rows`` texts of each kind, picked by hash. Without any
    trusted text there is nothing to learn and the result is none.
    """
    ids = trusted.where("doc_id IS NOT NULL").select("doc_id").distinct()
    good, all_ = ids.count(), docs.count()
    share = lambda rows: min(1.0, sample_rows / max(1, rows))
    picked = ids.where(key_share(F.col("doc_id"), F.lit("good")) < share(good)).withColumn("good", F.lit(True))
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id", "left")
        .withColumn("any", key_share(F.col("doc_id"), F.lit("any")) < share(all_))
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [features(text.as_py()).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("good"), batch.column("any"), pa.array(made, pa.binary())], ["good", "any", "features"]
            )

    made = rows.select("text", "good", "any").mapInArrow(measure, "good boolean, any boolean, features binary")
    measured = staged(made, "features")
    sample = measured.where("good OR any").toArrow()
    kind = lambda name: _stacked(pa.chunked_array([sorted(sample.filter(pc.fill_null(sample[name], False))["features"].to_pylist())], pa.binary()))
    positive, unlabelled = kind("good"), kind("any")  # sorted, so the same model whatever order tasks end in
    if not len(positive) or not len(unlabelled):
        return None
    count, total, squares = np.split(_sums(measured, lambda x: np.concatenate([[len(x)], x.sum(axis=0), (x**2).sum(axis=0)])), [1, 1 + FEATURES])
    mean = total / count
    model = QualityModel(mean, np.sqrt(np.maximum(squares / count - mean**2, 0)) + 1e-3)
    scaled_good, scaled_any = model.scaled(positive), model.scaled(unlabelled)
    for steps in (800, 800):
        model.weights = fit_positive_unlabelled(scaled_good, scaled_any, model.prior, steps)
        scores = scaled_good @ model.weights
        cuts = prior_cuts(scores)
        reached = _sums(measured, lambda x, cuts=cuts: ((model.scaled(x) @ model.weights)[:, None] >= cuts).sum(axis=0).astype(float))
        model.prior = class_prior(scores, reached / count, cuts)
    model.weights = fit_positive_unlabelled(scaled_good, scaled_any, model.prior, 2000)
    return model


def quality_score(spark: SparkSession, model: QualityModel | None):
    """A column function that scores texts; without a model every text gets 1."""
    held = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            model = held.value
            yield pa.array(np.ones(len(part)) if model is None else model.score(part.to_pylist()), pa.float64())

    return score


def _learned(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model from the rows that may be learned from."""
    return fit_quality(
        docs.where(~held_out(F.col("doc_id"))), labels.where((F.col("quality") == 1) & ~held_out(F.col("doc_id")))
    )


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, score, predicted``.

    ``labels`` names good texts by ``quality = 1``. A fifth of the documents,
    by hash of ``doc_id``, is held out of learning. Null and empty texts get
    the score of a text without words, and equal texts equal scores. An empty
    table gives no rows.
    """
    score = quality_score(docs.sparkSession, _learned(docs, labels))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = GOOD_SCORE) -> DataFrame:
    """The rows whose text scores at least ``least``, all columns unchanged."""
    score = quality_score(docs.sparkSession, _learned(docs, labels))
    return docs.where(score(F.col("text")) >= least)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    prepare(spark)
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
