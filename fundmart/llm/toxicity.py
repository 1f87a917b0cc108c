"""Scoring texts for toxicity with a linear classifier on character n-grams.

A text's features are the n-grams it holds anywhere, hashed. Each counts as
much as its naive Bayes log-count ratio, how much more often toxic texts hold
it than others, times a weight that logistic regression learns.

The model is fitted on a bounded sample of labelled texts (``MAX_ROWS``): Spark
counts n-grams by class, the ``FEATURES`` that tell the classes apart best are
kept, and only their places in the sample reach the driver. Every text is then
scored whole, in its own partition, with nothing shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.llm.common import column, picked, raw_bytes
from fundmart.session import stored

SIZES = (4, 5, 6)
BUCKETS = 1 << 20
CHUNKS = 64
MAX_ROWS = 20_000
FEATURES = 4096
LEAST_SURPRISE = 25.0  # chi-squared; among a million n-grams, chance alone reaches it less than once

# Lower-cases A-Z and blanks the rest of ASCII, so words look alike beside any mark.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_FACTOR = np.uint32(0x9E3779B1)


def ngrams(text: bytes) -> np.ndarray:
    """The bucket of every n-gram of a text, repeats included."""
    letters = np.frombuffer(b" " + text.translate(_FOLD) + b" ", np.uint8).astype(np.uint32)
    found, mixed = [], letters
    for size in range(2, max(SIZES) + 1):
        if len(mixed) < 2:
            break
        mixed = mixed[:-1] * _FACTOR + letters[size - 1 :]
        if size in SIZES:
            found.append(((mixed ^ (mixed >> np.uint32(15))) * _FACTOR) >> np.uint32(12))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


@dataclass(frozen=True)
class Model:
    """Log-odds of a toxic text: ``intercept`` plus the weights of the features it holds."""

    intercept: float
    features: np.ndarray
    weights: np.ndarray


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int32)
    for batch in batches:
        for text, toxic in zip(raw_bytes(batch.column("text")), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic, np.unique(ngrams(text))] += 1
    parts = counts.reshape(2, CHUNKS, -1)
    yield pa.RecordBatch.from_arrays([pa.array(range(CHUNKS), pa.int32()), *(pa.array([p.tobytes() for p in side]) for side in parts)], ["chunk", "clean", "toxic"])


def _choose(counts: pd.DataFrame, clean_rows: int, toxic_rows: int) -> pd.DataFrame:
    """The features of one chunk that separate the classes best, with their log-count ratios."""
    clean, toxic = (sum(np.frombuffer(x, np.int32).astype(np.int64) for x in counts[side]) for side in ("clean", "toxic"))
    ratio = np.log((toxic + 1) / (toxic_rows + 2)) - np.log((clean + 1) / (clean_rows + 2))
    held = toxic + clean
    rows = clean_rows + toxic_rows
    share = (toxic_rows + 1) / (rows + 2)
    surprise = (toxic - held * share) ** 2 / (share * (1 - share) * np.maximum(held * (1 - held / (rows + 1)), 1))
    best = np.argsort(-surprise, kind="stable")[: FEATURES // CHUNKS]
    best = best[surprise[best] >= LEAST_SURPRISE]
    return pd.DataFrame({"feature": best + int(counts["chunk"].iloc[0]) * (BUCKETS // CHUNKS), "ratio": ratio[best]})


def _places(batches: Iterator[pa.RecordBatch], features: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Which of the chosen features each sampled text holds."""
    number = np.full(BUCKETS, -1, np.int32)
    number[features] = np.arange(len(features))
    for batch in batches:
        held = [np.unique(n[n >= 0]) for n in (number[ngrams(t)] for t in raw_bytes(batch.column("text")))]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(held, pa.list_(pa.int32()))], ["toxic", "held"])


def _regress(held: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, penalty: float = 1.0, steps: int = 400) -> tuple[float, np.ndarray]:
    """Logistic regression by gradient steps with running scales (Adam)."""
    row = np.repeat(np.arange(len(held)), [len(h) for h in held])
    feature = np.concatenate([*held, np.zeros(0, np.int32)]).astype(np.int64)
    value = ratio[feature]
    theta = np.zeros(len(ratio) + 1)
    theta[-1] = np.log((toxic.sum() + 1) / ((1 - toxic).sum() + 1))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        odds = theta[-1] + np.bincount(row, theta[feature] * value, len(held))
        error = 1 / (1 + np.exp(-np.clip(odds, -500, 500))) - toxic
        slope = np.append(np.bincount(feature, error[row] * value, len(ratio)) + penalty * theta[:-1], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return float(theta[-1]), theta[:-1] * ratio


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = MAX_ROWS) -> Model:
    """Fit on the labelled documents, or on about ``max_rows`` of them picked by a hash of the id.

    Rows without an id or a label are left out; of several labels of one id
    the highest counts. Without labelled texts every score is 0.5.
    """
    known = labels.select(column(id_col).alias("id"), column(label_col).cast("int").alias("toxic")).dropna()
    known = known.groupBy("id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_rows / max(known.count(), 1))
    chosen_ids = known.where(picked("id", share))
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    # The sample is bounded, so it may be broadcast: the corpus is read once and stays where it is.
    sample = stored(texts.join(F.broadcast(chosen_ids), "id").select("text", "toxic")).repartition(8)
    sizes = dict(sample.groupBy("toxic").count().collect())
    clean_rows, toxic_rows = sizes.get(0, 0), sizes.get(1, 0)
    counts = sample.mapInArrow(_count, "chunk int, clean binary, toxic binary")
    choose = partial(_choose, clean_rows=clean_rows, toxic_rows=toxic_rows)
    chosen = counts.groupBy("chunk").applyInPandas(lambda c: choose(c), "feature int, ratio double").toPandas().sort_values("feature")
    features, ratio = chosen["feature"].to_numpy(np.int64), chosen["ratio"].to_numpy()
    rows = sample.mapInArrow(partial(_places, features=features), "toxic int, held array<int>").toPandas()
    intercept, weights = _regress(list(rows["held"]), rows["toxic"].to_numpy(float), ratio)
    return Model(intercept, features, weights)


def score(docs: DataFrame, model: Model, text_col: str = "text", output: str = "score") -> DataFrame:
    """Add each whole text's probability of being toxic; null and empty texts get that of a text without features."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight = np.zeros(BUCKETS)
        weight[model.features] = model.weights
        for texts in columns:
            odds = np.full(len(texts), model.intercept)
            for i, text in enumerate(raw_bytes(texts)):
                held = ngrams(text)
                odds[i] += weight[np.unique(held[weight[held] != 0])].sum()
            yield pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    probability = F.arrow_udf(run, "double").asNondeterministic()
    return docs.withColumn(output, probability(column(text_col)))
