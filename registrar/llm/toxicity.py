"""Toxicity of documents: subword-bag embeddings averaged into a linear softmax.

A word's embedding is the mean of vectors for itself and its character n-grams, so a misspelling
never seen before still shares most of its vector.  A document's bag is the mean of its few worst
words, and a softmax over that mean says how likely it is toxic.  So a few insults count in a long
text as much as in a short one, wherever they stand.

Vectors and softmax are trained together in numpy.  Labels are known for documents, not words:
training starts from words found mostly in toxic documents, and then goes on with those that the
model itself finds worst, in toxic and in clean documents.  Some clean documents teach nothing but
how high the worst words of a clean text can score.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W_]+")
BUCKETS, SIZE, WORST = 1 << 16, 8, 2
#: A worker forgets its words' scores beyond this number, so its memory stays bounded.
WORDS_KEPT = 600_000


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the words themselves and of their 3- to 5-grams, and the word that each belongs to."""
    codes = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le", "replace"), "<u4")
    starts = np.flatnonzero(codes == ord("<"))
    owner = np.cumsum(codes == ord("<")) - 1
    place = np.arange(len(codes)) - starts[owner]
    mixed = codes * np.uint32(0x9E3779B1) + np.uint32(1)
    whole = np.add.reduceat(mixed * (2 * place.astype(np.uint32) + np.uint32(0x85EBCA6B)), starts) if len(words) else codes
    hashes, owners, grams = [whole], [np.arange(len(words))], mixed.copy()
    for n in range(2, 6):
        grams = grams[:-1] * np.uint32(0xC2B2AE35) ^ mixed[n - 1 :]
        if n > 2:
            inside = owner[: len(grams)] == owner[n - 1 :]
            hashes.append(grams[inside])
            owners.append(owner[: len(grams)][inside])
    hashed = np.concatenate(hashes)
    return (hashed ^ (hashed >> np.uint32(15))) % np.uint32(BUCKETS), np.concatenate(owners)


def word_scores(words: list[str], bucket_scores: np.ndarray) -> np.ndarray:
    buckets, owner = subwords(words)
    return np.bincount(owner, bucket_scores[buckets], len(words)) / np.maximum(np.bincount(owner, minlength=len(words)), 1)


def worst_mean(scores: np.ndarray) -> float:
    """Mean of the WORST highest scores, or of all if there are fewer; 0 for none."""
    return float(np.partition(scores, -WORST)[-WORST:].mean()) if len(scores) > WORST else float(scores.mean()) if len(scores) else 0.0


class ToxicityModel:
    """What a bag's words add to the log odds of being toxic, by subword bucket."""

    def __init__(self, bucket_scores: np.ndarray, bias: float):
        self.bucket_scores, self.bias = bucket_scores.astype(np.float32), bias

    def score_column(self, text: Column) -> Column:
        """Likelihood, 0 to 1, that a text is toxic; a text without words gets that of an empty bag."""
        bucket_scores, bias = self.bucket_scores, self.bias

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known: dict[str, float] = {}
            for texts in batches:
                worst = []
                for at in range(0, len(texts), 200):
                    split = [set(WORDS.findall((t.as_py() or "").lower())) for t in texts[at : at + 200]]
                    if len(known) > WORDS_KEPT:
                        known.clear()
                    new = list(set().union(*split).difference(known))
                    known.update(zip(new, word_scores(new, bucket_scores).tolist(), strict=True))
                    worst += [worst_mean(np.fromiter(map(known.__getitem__, words), float, len(words))) for words in split]
                yield pa.array(1 / (1 + np.exp(-np.clip(np.array(worst) + bias, -50, 50))))

        return F.arrow_udf(score, "double", F.ArrowUDFType.SCALAR_ITER)(text)


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", sample_per_label: int = 1500) -> ToxicityModel:
    """Learn from texts labelled 0 or 1; about ``sample_per_label`` texts of each label are used.

    Rows with a null or any other label teach nothing.  If a label is missing altogether, every
    score is 0 or 1 accordingly, and 0 if both are.
    """
    rows = labelled.select(F.col(label_col).cast("int").alias("label"), F.coalesce(text_col, F.lit("")).alias("text")).where("label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 50.0 if 1 in sizes else -50.0)
    sample = rows.sampleBy("label", {k: min(1.0, sample_per_label / n) for k, n in sizes.items()}, seed=1)
    return train((r["text"], r["label"]) for r in sample.toLocalIterator())


def train(texts: Iterable[tuple[str, int]], rounds: int = 5, epochs: int = 3, clean_share: float = 0.99) -> ToxicityModel:
    """Every fourth clean text is kept apart; at least ``clean_share`` of these stay below even odds."""
    rng = np.random.default_rng(1)
    number: dict[str, int] = {}
    docs, labels = [], []
    for text, label in texts:
        docs.append(np.array(sorted({number.setdefault(w, len(number)) for w in WORDS.findall(text.lower())}), np.int64))
        labels.append(label)
    toxic = np.array(labels) == 1
    apart = ~toxic & (np.cumsum(~toxic) % 4 == 0)
    held, docs, toxic = [d for d, a in zip(docs, apart, strict=True) if a], [d for d, a in zip(docs, apart, strict=True) if not a], toxic[~apart]
    buckets, owner = subwords(list(number))
    order = np.argsort(owner, kind="stable")
    buckets, starts = buckets[order], np.searchsorted(owner[order], np.arange(len(number) + 1))
    seen = [np.bincount(np.concatenate([d for d, t in zip(docs, toxic, strict=True) if t == side] or [[]]).astype(int), minlength=len(number))
            for side in (False, True)]
    # To begin with, a word's score is how much more often toxic documents hold it.
    scores = np.log((seen[1] + 0.1) / (toxic.sum() + 1)) - np.log((seen[0] + 0.1) / ((~toxic).sum() + 1))
    vectors = rng.normal(0, 0.1, (BUCKETS, SIZE))
    softmax, bias = rng.normal(0, 0.5, (SIZE, 2)), np.zeros(2)
    steps = [np.full_like(x, 1e-6) for x in (vectors, softmax, bias)]

    def learn(values: np.ndarray, gradient: np.ndarray, squares: np.ndarray, rate: float) -> None:
        squares += gradient**2
        values -= rate * gradient / np.sqrt(squares)

    for _ in range(rounds):
        chosen, label = [], []
        for doc, is_toxic in zip(docs, toxic, strict=True):
            chosen.append(doc[np.argsort(-scores[doc], kind="stable")[:WORST]])
            if is_toxic and len(doc):  # one insult is enough, whatever word stands with it
                chosen.append(np.array([doc[scores[doc].argmax()], rng.choice(doc)]))
            elif len(doc):  # any other words of a clean text are clean as well
                chosen += [rng.choice(doc, WORST) for _ in range(2)]
            label += [int(is_toxic)] * (len(chosen) - len(label))
        label = np.array(label)
        weight = len(label) / (2 * np.maximum(np.bincount(label, minlength=2), 1))
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(chosen)), max(1, len(chosen) // 500)):
                words = np.concatenate([chosen[i] for i in batch])
                run = np.repeat(np.arange(len(batch)), [len(chosen[i]) for i in batch])
                parts = starts[words + 1] - starts[words]
                at = buckets[np.repeat(starts[words] - np.cumsum(parts) + parts, parts) + np.arange(parts.sum())]
                share = np.repeat(1 / (parts * np.maximum(np.bincount(run, minlength=len(batch)), 1)[run]), parts)
                run = np.repeat(run, parts)
                mean = np.stack([np.bincount(run, vectors[at, k] * share, len(batch)) for k in range(SIZE)], axis=1)
                logits = mean @ softmax + bias
                chance = np.exp(logits - logits.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                error = (chance - np.eye(2)[label[batch]]) * weight[label[batch], None] / len(batch)
                back = error @ softmax.T
                pull = np.stack([np.bincount(at, back[run, k] * share, BUCKETS) for k in range(SIZE)], axis=1)
                learn(softmax, mean.T @ error, steps[1], 0.2)
                learn(bias, error.sum(axis=0), steps[2], 0.2)
                learn(vectors, pull, steps[0], 0.4)
        per_bucket = vectors @ (softmax[:, 1] - softmax[:, 0])
        scores = np.add.reduceat(per_bucket[buckets], starts[:-1]) / np.diff(starts) if len(number) else scores
    clean = np.quantile([worst_mean(scores[doc]) for doc in held], clean_share, method="lower") if held else -np.inf
    return ToxicityModel(per_bucket, float(min(bias[1] - bias[0], -clean)))
