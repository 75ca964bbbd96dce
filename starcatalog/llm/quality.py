"""A text quality score learned from pairs: which of two documents is the better one.

The Bradley-Terry model gives each document a score, linear in features of its text, such that
the difference of two scores is the log odds that the first is preferred. It is fitted by
logistic loss on the feature differences of pairs of a good and a poor document. Documents whose
score lies in the lower quantile that poor documents make up are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from .texts import map_texts

# Labelled rows that the model is fitted on at most; scores are given to every row.
SAMPLE_ROWS = 8_000
PAIRS = 40_000
THRESHOLD = 0.3


def features(text: bytes) -> list[float]:
    """Shares between 0 and 1 that tell running text from noise, as one list per text.

    Lines are looked at one by one too, because noise often fills only some of them.
    """
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    shares = np.array([_shares(line) for line in lines] or [_shares(b"")])
    weights = np.array([len(line) for line in lines] or [1.0])
    whole = weights @ shares / weights.sum()
    noisy = (shares > 0.5).T @ weights / weights.sum()
    short = 1 / (1 + len(text) / 50)
    return [*whole, *np.sqrt(whole), *noisy, 1 - len(set(lines)) / max(1, len(lines)), short]


def _shares(line: bytes) -> list[float]:
    words = line.split()
    n = max(1, len(words))
    size = max(1, len(line))
    stripped = line.translate(None, b"#*$%&|<>")
    shouted = sum(map(bytes.isupper, words))
    return [
        min(1.0, 3 * (len(line) - len(stripped)) / size),
        shouted / n,
        min(1.0, line.count(b"!") / n),
        line.count(b"|") / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(words)) / n,
        sum(map(bytes.isdigit, words)) / n,
    ]


def add_features(df: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
    def start():
        kind = pa.list_(pa.float64())
        return lambda texts: [pa.array([features(t) for t in texts.cast(pa.binary()).to_pylist()], type=kind)]

    return map_texts(df, text, keep, [StructField("features", ArrayType(DoubleType(), containsNull=False))], start)


@dataclass
class PairwiseModel:
    weights: np.ndarray
    cut: float
    scale: float

    def score(self, found: np.ndarray) -> np.ndarray:
        """0 to 1; THRESHOLD at the quantile that separates rejected documents."""
        level = (found @ self.weights - self.cut) / self.scale + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(level, -500, 500)))


def fit_pairs(found: np.ndarray, good: np.ndarray, seed: int = 7) -> PairwiseModel:
    """Fit the scores by Newton steps on the logistic loss of sampled pairs.

    With labels of one kind only there is nothing to prefer, and every document is accepted.
    """
    low, high = np.flatnonzero(~good), np.flatnonzero(good)
    if not len(low) or not len(high):
        return PairwiseModel(np.zeros(found.shape[1]), -1.0, 1.0)
    rng = np.random.default_rng(seed)
    gaps = found[rng.choice(high, PAIRS)] - found[rng.choice(low, PAIRS)]
    weights = np.zeros(found.shape[1])
    for _ in range(25):
        odds = 1 / (1 + np.exp(np.clip(gaps @ weights, -500, 500)))
        slope = gaps.T @ odds / PAIRS - 1e-3 * weights
        curve = (gaps * (odds * (1 - odds))[:, None]).T @ gaps / PAIRS + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    scores = found @ weights
    # Between the scores at both sides of the quantile that poor documents make up.
    ranked = np.sort(scores)
    cut = (ranked[len(low) - 1] + ranked[len(low)]) / 2
    return PairwiseModel(weights, float(cut), float(scores.std() or 1.0) / 4)


def fit(df: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> PairwiseModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1), of which at most ``sample_rows`` are used.

    The sample is the rows with the least hashes of their ids. Null labels and labels of
    documents that ``df`` lacks are left out.
    """
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    source = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")).join(chosen, "doc_id")
    rows = add_features(source, "text", ("doc_id", "quality")).toPandas().sort_values("doc_id")
    found = np.array(rows["features"].tolist(), dtype=float).reshape(len(rows), len(features(b"")))
    return fit_pairs(found, rows["quality"].to_numpy() == 1)


def score(
    df: DataFrame, model: PairwiseModel, text: str = "text", keep: Sequence[str] = ("doc_id",), into: str = "score"
) -> DataFrame:
    """The ``keep`` columns plus the score, from 0 to 1, of every row's whole text.

    Null and empty texts are scored like any other.
    """

    def start():
        def run(texts: pa.Array) -> list[pa.Array]:
            found = np.array([features(t) for t in texts.cast(pa.binary()).to_pylist()])
            return [pa.array(model.score(found), type=pa.float64())]

        return run

    return map_texts(df, text, keep, [StructField(into, DoubleType())], start)
