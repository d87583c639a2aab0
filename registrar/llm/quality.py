"""Quality of documents by co-training on two views.

One classifier sees only the content of a text, the other only what the document's record and
layout say: length, lines, source and language.  Both start from labelled documents.  In each
round both score all unlabelled documents; either one labels those it is surest of, evenly over the
sources, and the other learns from them too.  At the end both are calibrated together on labelled documents that taught neither,
so a view that says little about quality counts for little.
"""

import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.llm.tables import labelled_sample, remove, stored

PAIRS, NAMES = 1024, 64


def content_view(text: str) -> np.ndarray:
    """Shares of hashed character pairs, and how often a text repeats its words."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    mixed = codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:] * np.uint32(0x85EBCA6B)
    pairs = np.sqrt(np.bincount((mixed ^ (mixed >> np.uint32(15))) % PAIRS, minlength=PAIRS) / max(1, len(mixed)))
    words = text.split()
    again = sum(map(eq, words, words[1:])) / max(1, len(words))
    return np.r_[pairs * 4, again * 2, 1 - len(set(words)) / max(1, len(words))]


def record_view(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """Length, lines and length of lines on a log scale; source and language as hashed names."""
    lines = text.count("\n") + 1
    shape = np.log1p([len(text), lines, len(text) / lines]) / 10
    names = np.zeros(NAMES)
    for kind, name in (("source", source), ("lang", lang)):
        names[zlib.crc32(f"{kind}={name}".encode("utf-8", "replace")) % NAMES] += 1
    return np.r_[shape, names]


def fit_logistic(rows: np.ndarray, labels: np.ndarray, turns: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression, the bias last; both labels weigh the same in all."""
    rows = np.c_[rows, np.ones(len(rows))]
    weight = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    weights, speed, scale = np.zeros(rows.shape[1]), 0.0, np.zeros(rows.shape[1])
    for turn in range(1, turns + 1):  # Adam
        gradient = rows.T @ ((odds_to_chance(rows @ weights) - labels) * weight) + decay * weights
        speed = 0.9 * speed + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        weights = weights - 0.1 * (speed / (1 - 0.9**turn)) / (np.sqrt(scale / (1 - 0.99**turn)) + 1e-8)
    return weights


def odds_to_chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))


def odds_column(text: Column, source: Column, lang: Column, views: list[np.ndarray]) -> Column:
    """Log odds of good quality by each view; a null text counts as empty."""
    content, record = views

    def odds(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, sources, langs in batches:
            found = np.zeros((2, len(texts)))
            for i, (t, s, g) in enumerate(zip(texts, sources, langs, strict=True)):
                t = t.as_py() or ""
                found[:, i] = (content_view(t) @ content[:-1] + content[-1], record_view(t, s.as_py(), g.as_py()) @ record[:-1] + record[-1])
            yield pa.StructArray.from_arrays([pa.array(f) for f in found], ["content", "record"])

    return F.arrow_udf(odds, "struct<content: double, record: double>", F.ArrowUDFType.SCALAR_ITER)(text, source.cast("string"), lang.cast("string"))


class QualityModel:
    """Weights of the two views and of their combination."""

    def __init__(self, views: list[np.ndarray], combined: np.ndarray):
        self.views, self.combined = views, [float(w) for w in combined]

    def score_column(self, text: Column, source: Column, lang: Column) -> Column:
        """Likelihood, 0 to 1, of good quality."""
        odds, (content, record, bias) = odds_column(text, source, lang, self.views), self.combined
        return 1 / (1 + F.exp(-(odds["content"] * content + odds["record"] * record + bias)))


def views_of(docs: DataFrame) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Both views, ``label`` and ``teacher`` of a bounded number of documents."""

    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.r_[content_view(r["text"] or ""), record_view(r["text"] or "", r["source"], r["lang"])].astype(np.float32).tobytes()
                    for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["label"], batch["teacher"], pa.array(rows, pa.binary())], ["label", "teacher", "view"])

    rows = docs.select("label", "teacher", "text", F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang")).mapInArrow(
        views, "label int, teacher int, view binary").collect()
    both = np.array([np.frombuffer(r["view"], np.float32) for r in rows]).reshape(len(rows), PAIRS + 2 + NAMES + 3)
    return [both[:, : PAIRS + 2], both[:, PAIRS + 2 :]], np.array([r["label"] for r in rows], int), np.array([r["teacher"] for r in rows], int)


def surest(scored: DataFrame, count: int, sure: float) -> DataFrame:
    """Up to ``count`` documents (doc_id, label, teacher) that each view is surest of for each label.

    Sources take turns: first the surest document of each, then the second of each, and so on.
    """
    odds = F.array(F.struct(F.lit(0).alias("teacher"), F.col("content").alias("odds")), F.struct(F.lit(1).alias("teacher"), F.col("record").alias("odds")))
    told = scored.select("doc_id", "source", F.explode(odds).alias("o")).select("doc_id", "source", "o.*").where(F.abs("odds") >= float(np.log(sure / (1 - sure))))
    told = told.withColumn("label", (F.col("odds") > 0).cast("int"))
    order = [F.desc(F.abs("odds")), F.xxhash64("doc_id")]
    turn = F.row_number().over(Window.partitionBy("teacher", "label", "source").orderBy(*order))
    told = told.withColumn("turn", turn).where(F.col("turn") <= count)
    place = F.row_number().over(Window.partitionBy("teacher", "label").orderBy("turn", *order))
    return told.withColumn("place", place).where(F.col("place") <= count).select("doc_id", "label", "teacher")


def fit(docs: DataFrame, labels: DataFrame, rounds: int = 2, sample: int = 3000, sure: float = 0.98) -> QualityModel:
    """Co-train on ``docs`` (doc_id, text, source, lang) and ``labels`` (doc_id, quality 0 or 1).

    Learns from about ``sample`` labelled documents of each label, a third of which only calibrates, and in each round from
    up to half as many of each label that the other view is ``sure`` of.  Without both labels there is nothing to tell
    apart: every document then scores as the only label there is, and 1 if there is none.
    """
    rows = docs.select("doc_id", "text", "source", "lang")
    views, label, _ = views_of(labelled_sample(rows, labels, "quality", sample).withColumn("teacher", F.lit(-1)))
    if len(set(label)) < 2:
        return QualityModel([np.zeros(PAIRS + 3), np.zeros(NAMES + 4)], np.array([0, 0, -50.0 if 0 in label else 50.0]))
    apart = np.arange(len(label)) % 3 == 0
    if len(set(label[apart])) < 2 or len(set(label[~apart])) < 2:
        apart = np.ones(len(label), bool)  # too few rows to keep some apart
    taught = ~apart if not apart.all() else apart
    weights = [fit_logistic(view[taught], label[taught]) for view in views]
    for _ in range(rounds):
        odds = odds_column(F.col("text"), F.col("source"), F.col("lang"), weights)
        scored, path = stored(rows.where("doc_id is not null").select("doc_id", F.col("source").cast("string").alias("source"), odds.alias("odds")).select(
            "doc_id", "source", "odds.*"), "scored")  # stored, as the labels should meet ids and not texts
        free = scored.join(labels.where("quality in (0, 1)").select("doc_id").distinct(), "doc_id", "left_anti")
        told, told_path = stored(surest(free, sample // 2, sure), "told")
        new, new_label, teacher = views_of(rows.join(F.broadcast(told), "doc_id"))
        weights = [fit_logistic(np.concatenate([view[taught], more[teacher != pupil]]), np.concatenate([label[taught], new_label[teacher != pupil]]))
                   for pupil, (view, more) in enumerate(zip(views, new, strict=True))]
        remove(docs.sparkSession, path)
        remove(docs.sparkSession, told_path)
    odds = np.stack([view @ w[:-1] + w[-1] for view, w in zip(views, weights, strict=True)], axis=1)
    return QualityModel(weights, fit_logistic(odds[apart], label[apart]))
