"""Language identification by nearest centroid.

A text is the vector of its character runs (one to three characters), hashed, weighted by TF-IDF and scaled to
length one. Each language has a few centroids, found by clustering its training texts, so that different kinds
of text of one language need not share a mean. A text gets the language of the centroid with the largest
cosine; one farther from it than nearly all training texts is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kmpost.llm.text_hashing import character_counts

FEATURES = 2048
#: Training texts in all, and for each language, at most (about; they are drawn by hash).
TRAINING_ROWS = 6000
LANGUAGE_ROWS = 400
CENTROIDS = 3
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Inverse document frequencies; centroids with their language and least accepted cosine."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vector(self, text: str) -> np.ndarray:
        weighted = np.log1p(character_counts(text, FEATURES)) * self.idf
        return weighted / max(np.linalg.norm(weighted), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, cosine, accepted); ``und`` for a text without letters."""
        if not text or not len(self.languages) or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        cosines = self.centroids @ self.vector(text)
        best = int(np.argmax(cosines))
        return self.languages[best], float(min(1.0, max(0.0, cosines[best]))), bool(cosines[best] >= self.least[best])


def _cluster(vectors: np.ndarray, count: int) -> np.ndarray:
    """Unit centroids of rows of length one, by k-means from spread starts."""
    centroids = vectors[:1]
    for _ in range(min(count, len(vectors)) - 1):
        centroids = np.vstack((centroids, vectors[np.argmin((vectors @ centroids.T).max(axis=1))]))
    for _ in range(15):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.array([vectors[nearest == c].sum(axis=0) for c in range(len(centroids)) if (nearest == c).any()])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learns from the rows of ``docs`` (doc_id, text, lang) that have a language and a text.

    Draws about ``LANGUAGE_ROWS`` texts of each language and ``TRAINING_ROWS`` in all.
    """
    known = docs.filter("lang is not null and text is not null")
    # One small row for each language, of which the model holds several centroids anyway.
    counts = known.groupBy("lang").agg(F.count("*").alias("n")).collect()
    each = min(LANGUAGE_ROWS, TRAINING_ROWS // max(1, len(counts)))
    shares = docs.sparkSession.createDataFrame([(r["lang"], each / r["n"]) for r in counts], "lang string, share double")
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id", F.length("text")), F.lit(1 << 30)) / float(1 << 30)

    @F.pandas_udf("binary")
    def count_runs(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: character_counts(t, FEATURES).astype(np.float32).tobytes())

    sample = (known.select("doc_id", "text", "lang").join(F.broadcast(shares), "lang").filter(draw < F.col("share"))
              .select("lang", count_runs("text").alias("runs")).collect())
    sample = sorted((r["lang"], bytes(r["runs"])) for r in sample)
    runs = np.array([np.frombuffer(r, np.float32) for _, r in sample]).reshape(len(sample), FEATURES)
    runs, names = runs[runs.any(axis=1)], np.array([n for n, _ in sample])[runs.any(axis=1)]
    idf = np.log((len(runs) + 1) / ((runs > 0).sum(axis=0) + 1)) + 0.1
    vectors = np.log1p(runs) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    centroids, languages, least = [], [], []
    for name in np.unique(names):
        own = vectors[names == name]
        found = _cluster(own, CENTROIDS)
        cosines = own @ found.T
        for c in range(len(found)):
            members = cosines[np.argmax(cosines, axis=1) == c, c]
            least.append(float(np.quantile(members, 0.01)) if len(members) else 1.0)
        centroids.append(found)
        languages += [str(name)] * len(found)
    stacked = np.vstack(centroids) if centroids else np.empty((0, FEATURES))
    return LanguageModel(idf, stacked, languages, np.array(least))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (the cosine) and accepted for each row of ``docs`` (doc_id, text).

    Null texts and texts without letters are ``und`` with score 0. Only the text is used; other columns are ignored.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column("text")]
            languages, scores, accepted = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(accepted, pa.bool_())], ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        identify, "doc_id bigint, lang_pred string, score double, accepted boolean")
