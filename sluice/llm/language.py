"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of hashed letter n-grams. Document
frequencies cover every text that may be learned from. The vectors of a bounded
sample of each language are clustered by cosine, so that a language written in
several manners has a centroid for each. A text gets the language of its nearest
centroid, and is marked as doubtful when it is farther from it than nearly all
texts of that cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.shared import held_out, key_share, prepare, staged
from sluice.session import read_table

#: Hashed n-gram places.
PLACES = 1 << 12
#: Longest n-gram in letters.
LONGEST = 3
#: Centroids per language.
CLUSTERS = 4
#: About the most texts per language that centroids are fitted to.
SAMPLE_ROWS = 1_000
#: Share of a cluster's own texts that lie beyond its limit.
BEYOND = 0.005

_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """The lower-cased letter for every code below 65,536, and zero for all else; made once per process."""
    if not _LETTERS:
        table = np.zeros(1 << 16, np.uint32)
        for code in range(1 << 16):
            if chr(code).isalpha():
                low = chr(code).lower()
                table[code] = ord(low) if len(low) == 1 else code
        _LETTERS.append(table)
    return _LETTERS[0]


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed n-grams of up to three letters over a whole text; none if it has no letter.

    All else than letters ends a word, and n-grams may hold one word end.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    low = _letters()[np.minimum(codes, 0xFFFF)]
    far = codes > 0xFFFF
    if far.any():
        low[far] = [c if chr(c).isalpha() else 0 for c in codes[far].tolist()]
    word = low > 0
    if not word.any():
        return None
    edge = np.concatenate(([True], word[1:] | word[:-1]))
    low = np.concatenate(([0], low[edge], [0])).astype(np.uint32)  # runs of other signs count as one word end
    counts, code = np.zeros(PLACES, np.int64), np.zeros(len(low), np.uint32)
    for n in range(1, LONGEST + 1):
        code = code[: len(low) - n + 1] * np.uint32(0x9E3779B1) + low[n - 1 :] + np.uint32(n)
        counts += np.bincount((code * np.uint32(0x85EBCA6B)) >> np.uint32(20), minlength=PLACES)
    return counts


def vector(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The normalised TF-IDF vector; frequent n-grams count by their logarithm."""
    found = np.log1p(counts) * weights
    return (found / max(np.linalg.norm(found), 1e-9)).astype(np.float32)


def cluster(rows: np.ndarray, clusters: int = CLUSTERS, rounds: int = 12) -> np.ndarray:
    """Centroids of length one, by spherical k-means from the rows farthest from one another."""
    centres = rows.mean(axis=0, keepdims=True)
    while len(centres) < min(clusters, len(rows)):
        centres = np.concatenate([centres, rows[[np.argmin((rows @ centres.T).max(axis=1))]]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = np.stack([rows[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


@dataclass
class LanguageModel:
    """What a text is compared with: one row per centroid."""

    weights: np.ndarray
    centres: np.ndarray
    languages: list[str]
    limits: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether that is doubtfully low.

        ``und`` with score zero for a text without a letter.
        """
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return "und", 0.0, True
        near = self.centres @ vector(counts, self.weights)
        best = int(near.argmax())
        return self.languages[best], float(np.clip(near[best], 0, 1)), bool(near[best] < self.limits[best])


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts with a letter, and in how many of them each n-gram place occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(PLACES + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    seen[:-1] += counts > 0
                    seen[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(PLACES + 1)), pa.array(seen)], ["place", "texts"])

    rows = docs.select("text").mapInArrow(count, "place long, texts long").groupBy("place").agg(F.sum("texts")).collect()
    seen = np.zeros(PLACES + 1, np.int64)
    for place, texts in rows:
        seen[place] = texts
    return int(seen[-1]), seen[:-1]


def fit_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, clusters: int = CLUSTERS) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang``; ``doc_id`` only picks the sample.

    Document frequencies cover all rows, and every language that occurs is
    learned. Centroids are fitted to about ``sample_rows`` texts of each. No
    labelled text, as in an empty table, gives a model that knows no language.
    """
    labelled = docs.where("lang IS NOT NULL")
    total, seen = document_frequencies(labelled)
    weights = np.log((1 + total) / (1 + seen)) + 0.05
    shares = labelled.groupBy("lang").count().select(F.col("lang").alias("name"), (sample_rows / F.col("count")).alias("share"))
    shares = staged(shares, "shares")  # of a known size, so that Spark need not shuffle the texts to meet it
    keyed = labelled.select("text", "lang", key_share(F.col("doc_id"), F.lit("sample")).alias("key"))
    sample = keyed.join(shares, F.col("lang") == F.col("name")).where("key < share").select("lang", "text")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [ngram_counts(text.as_py()) for text in batch.column("text")]
            made = pa.array([None if n is None else vector(n, weights).astype(np.float16).tobytes() for n in counts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), made], ["lang", "vector"])

    def centroids(own: pa.Table) -> pa.Table:
        rows = np.stack([np.frombuffer(v, np.float16) for v in sorted(own["vector"].to_pylist())]).astype(np.float32)
        centres = cluster(rows, clusters)
        near = rows @ centres.T
        mine = [near[near.argmax(axis=1) == i, i] for i in range(len(centres))]
        limits = [float(np.quantile(part, BEYOND)) if len(part) else 1.0 for part in mine]
        columns = [pa.array([own["lang"][0].as_py()] * len(centres)), pa.array([c.astype(np.float16).tobytes() for c in centres]), pa.array(limits)]
        return pa.table(columns, ["lang", "centre", "near"])

    # The sample of a language is bounded, so one task clusters it; only centroids reach the driver.
    found = sample.mapInArrow(vectors, "lang string, vector binary").where("vector IS NOT NULL")
    rows = found.groupBy("lang").applyInArrow(centroids, "lang string, centre binary, near double").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["centre"])))
    centres = [np.frombuffer(r["centre"], np.float16).astype(np.float32) for r in rows]
    return LanguageModel(
        weights, np.stack(centres) if rows else np.zeros((0, PLACES), np.float32), [r["lang"] for r in rows], np.array([r["near"] for r in rows])
    )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, doubtful`` for every row, from its whole text alone.

    Null texts and those without a letter are ``und`` with score zero. Of equally
    near languages the first by name is taken. Repeated rows get the same answer.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [held.value.predict(text) for text in batch.column("text").to_pylist()]
            columns = [[row[i] for row in found] for i in range(3)]
            kinds = (pa.string(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "lang_pred", "score", "doubtful"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, doubtful boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(prepare(spark), data_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = predict_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "doubtful")
