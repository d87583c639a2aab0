"""Language identification by the nearest centroid.

A text becomes a normalised TF-IDF vector of its letter trigrams, hashed to a fixed number of
buckets.  Each language has several centroids, found by clustering a sample of its texts, and
a text gets the language of the centroid with the largest cosine.  A text farther from that
centroid than the centroid's own training texts lie is marked as rejected.
"""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 4096
NO_LETTERS = re.compile(r"[\W\d_]+")


def trigram_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket of letter trigrams occurs; None if there is no letter."""
    letters = NO_LETTERS.sub(" ", f" {text or ''} ".lower())
    if not any(map(str.isalpha, letters)):
        return None
    codes = np.frombuffer(letters.encode("utf-32-le", "replace"), "<u4")
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA6B)) ^ (codes[2:] * np.uint32(0xC2B2AE35))
    return np.bincount((mixed ^ (mixed >> np.uint32(15))) % BUCKETS, minlength=BUCKETS)


def vectors(texts: list[str | None], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit TF-IDF vectors of the texts that have letters, and the places of these texts."""
    counts = [trigram_counts(t) for t in texts]
    places = np.array([i for i, c in enumerate(counts) if c is not None], np.int64)
    rows = np.array([counts[i] for i in places], np.float32).reshape(-1, BUCKETS)
    np.log1p(rows, out=rows)
    rows *= weights
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), places


def clusters(rows: np.ndarray, most: int, turns: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` unit centroids of the unit vectors ``rows``, and the centroid nearest to each row."""
    centres = rows[:1]
    while len(centres) < min(most, len(rows)):  # the next one starts at the row farthest from all
        nearest = (rows @ centres.T).max(axis=1)
        if nearest.min() > 0.999:
            break
        centres = np.concatenate([centres, rows[[nearest.argmin()]]])
    for _ in range(turns):
        own = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[own == k].sum(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres, (rows @ centres.T).argmax(axis=1)


class LanguageModel:
    """Centroids of languages and the weights of the trigram buckets."""

    def __init__(self, weights: np.ndarray, langs: list[str], centres: np.ndarray, reach: np.ndarray):
        self.weights, self.langs, self.centres, self.reach = weights, langs, centres, reach

    def predict_column(self, text: Column) -> Column:
        """Struct of ``lang`` (nearest; ``und`` without letters), ``score`` (cosine, 0 to 1) and ``rejected``."""
        weights, centres, reach = self.weights, self.centres, self.reach
        langs = np.array([*self.langs, UNKNOWN], object)

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                lang, score = np.full(len(texts), len(langs) - 1), np.zeros(len(texts))
                far = np.ones(len(texts), bool)
                for at in range(0, len(texts) if len(centres) else 0, 500):
                    rows, places = vectors(texts[at : at + 500].to_pylist(), weights)
                    near = rows @ centres.T
                    best, places = near.argmax(axis=1), places + at
                    lang[places], score[places] = best, np.clip(near.max(axis=1), 0, 1)
                    far[places] = score[places] < reach[best]
                yield pa.StructArray.from_arrays([pa.array(langs[lang], pa.string()), pa.array(score), pa.array(far)],
                                                 ["lang", "score", "rejected"])

        return F.arrow_udf(predict, "lang string, score double, rejected boolean", F.ArrowUDFType.SCALAR_ITER)(text)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_per_lang: int = 400,
        centroids_per_lang: int = 4, slack: float = 0.1) -> LanguageModel:
    """Learn languages from texts with a known one.

    Trigram weights count every labelled text.  Centroids are fitted on about
    ``sample_per_lang`` texts of each language.  ``slack`` is how much farther than its
    farthest training text a centroid still accepts a text.  Rows without a language or a
    letter teach nothing; without any others, every prediction is ``und``.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null")

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                if (counts := trigram_counts(text.as_py())) is not None:
                    seen += counts > 0
                    texts += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS + 1), pa.int32()), pa.array([*seen, texts], pa.int64())], ["bucket", "texts"])

    found = {r["bucket"]: r["n"] for r in rows.select("text").mapInArrow(occurrences, "bucket int, texts long")
             .groupBy("bucket").agg(F.sum("texts").alias("n")).collect()}
    texts = found.get(BUCKETS, 0)
    weights = 1 + np.log((1 + texts) / (1 + np.array([found.get(b, 0) for b in range(BUCKETS)])))
    weights = weights.astype(np.float32)

    def centres_of(group: pd.DataFrame) -> pd.DataFrame:
        sample, _ = vectors(group["text"].tolist(), weights)
        if not len(sample):
            return pd.DataFrame({"lang": [], "centre": [], "reach": []})
        centres, own = clusters(sample, centroids_per_lang)
        near = (sample * centres[own]).sum(axis=1)
        reach = [near[own == k].min(initial=1.0) - slack for k in range(len(centres))]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": list(centres), "reach": reach})

    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    sample = rows.sampleBy("lang", {k: min(1.0, sample_per_lang / n) for k, n in sizes.items()}, seed=1) if sizes else rows
    learned = sorted(sample.groupBy("lang").applyInPandas(centres_of, "lang string, centre array<float>, reach double").collect())
    return LanguageModel(weights, [r["lang"] for r in learned], np.array([r["centre"] for r in learned], np.float32).reshape(-1, BUCKETS),
                         np.array([r["reach"] for r in learned]))
