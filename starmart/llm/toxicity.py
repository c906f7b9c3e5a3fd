"""Score texts for toxicity with a naive Bayes weighted n-gram classifier.

A text's features are the distinct character n-grams it has, hashed. Each feature
is scaled by its log-count ratio: how much more often it occurs in toxic than in
other labelled texts. A logistic regression over the scaled features learns which
of them to trust.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import text_function

NGRAM_SIZES = (3, 4, 5)
HASH_BITS = 20
PART_CHARS = 1 << 20

# Labelled texts to learn from, for each of the two labels, chosen by hash.
SAMPLE_TEXTS = 1200
LEAST_TEXTS = 3
LEAST_RATIO = 1.0
KEPT_FEATURES = 1 << 14


def ngram_hashes(text: str) -> np.ndarray:
    """Hashes of all character n-grams of a text in lower case, repeats included."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    hashes = np.zeros(len(codes), np.uint32)
    found = []
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = (hashes[: max(0, len(codes) - size + 1)] + codes[size - 1 :] + np.uint32(1)) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        if size in NGRAM_SIZES:
            found.append((hashes * np.uint32(0x85EBCA77)) >> np.uint32(32 - HASH_BITS))
    return np.concatenate(found)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.used = self.weights != 0

    def score(self, text: str) -> float:
        """Probability that the text is toxic."""
        features = []
        overlap = max(NGRAM_SIZES) - 1
        for at in range(0, max(1, len(text)), PART_CHARS):
            hashes = ngram_hashes(text[max(0, at - overlap) : at + PART_CHARS])
            features.append(np.unique(hashes[self.used[hashes]]))
        total = self.bias + float(self.weights[np.unique(np.concatenate(features))].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def train(texts: list[tuple[bool, str]], rounds: int = 200, decay: float = 1e-3) -> ToxicityModel:
    """Fit the classifier to pairs of label and text.

    Features in fewer than ``LEAST_TEXTS`` texts, or nearly as frequent in both kinds
    of text, are left out, and so are all but the ``KEPT_FEATURES`` with the largest weights in the end. Both labels get equal weight in total. Without texts of
    both labels every score is 0.5.
    """
    size = 1 << HASH_BITS
    toxic = np.array([label for label, _ in texts], bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(size, np.float32), 0.0)
    rows = [np.unique(ngram_hashes(text)).astype(np.int32) for _, text in texts]
    with_toxic, with_other = np.zeros(size), np.zeros(size)
    for label, row in zip(toxic, rows):
        (with_toxic if label else with_other)[row] += 1
    ratio = np.log((with_toxic + 1) / (toxic.sum() + 2)) - np.log((with_other + 1) / ((~toxic).sum() + 2))
    ratio[(with_toxic + with_other < LEAST_TEXTS) | (np.abs(ratio) < LEAST_RATIO)] = 0
    rows = [row[ratio[row] != 0] for row in rows]
    owner, feature = np.repeat(np.arange(len(rows)), [len(row) for row in rows]), np.concatenate(rows)
    names, feature = np.unique(feature, return_inverse=True)
    scale = ratio[names]
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    weights, bias = np.zeros(len(names)), 0.0
    squares, bias_square = np.full(len(names), 1e-8), 1e-8
    for _ in range(rounds):
        totals = bias + np.bincount(owner, (weights * scale)[feature], len(rows))
        off = share * (1 / (1 + np.exp(-np.clip(totals, -500, 500))) - toxic)
        gradient = scale * np.bincount(feature, off[owner], len(names)) + decay * weights
        squares += gradient**2
        bias_square += off.sum() ** 2
        weights -= 0.05 * gradient / np.sqrt(squares)
        bias -= 0.05 * off.sum() / np.sqrt(bias_square)
    learned = np.zeros(size, np.float32)
    strongest = np.argsort(-np.abs(weights * scale), kind="stable")[:KEPT_FEATURES]
    learned[names[strongest]] = (weights * scale)[strongest]
    return ToxicityModel(learned, float(bias))


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> list[tuple[bool, str]]:
    """A bounded sample of labelled texts: up to about ``SAMPLE_TEXTS`` for each label, chosen by hash.

    The sample is drawn from the labels, so the join needs to move no texts.
    """
    rows = labels.select(
        F.col(id_col).alias("id"),
        (F.col(label_col) == 1).alias("toxic"),
        F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("sample")), F.lit(1 << 20)).alias("pick"),
    ).where("toxic is not null")
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    limit = F.when(F.col("toxic"), F.lit(SAMPLE_TEXTS / max(1, counts.get(True, 0)))).otherwise(
        F.lit(SAMPLE_TEXTS / max(1, counts.get(False, 0)))
    )
    chosen = F.broadcast(rows.where(F.col("pick") < limit * (1 << 20)))  # about twice SAMPLE_TEXTS rows
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    return [(r["toxic"], r["text"]) for r in texts.join(chosen, "id").orderBy("toxic", "pick").select("toxic", "text").collect()]


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of each text from 0 to 1; a null text scores as an empty one."""

    def start():
        return lambda texts: pa.array([model.score(t or "") for t in texts.to_pylist()], pa.float64())

    return text_function("double", start)(text)
