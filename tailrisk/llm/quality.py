"""Document quality by Bradley-Terry pairwise ranking.

Labelled documents give preference pairs: a good one is preferred to a bad one.
The chance that one document wins against another is the logistic function of
the difference of their scores, and scores are linear in features of the text,
so that weights follow from logistic loss on feature differences.  A quantile
of the labelled documents' scores then divides good from bad, at the share that
the labels call bad.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tailrisk.llm.tables import held_out, read_corpus_table, whole_text
from tailrisk.workspace import ship_package

# The model is fitted on at most this many labelled documents, chosen by hash.
LABELLED_AT_MOST = 20_000
PAIRS = 100_000
RIDGE = 1e-3
NEWTON_STEPS = 25
SEED = 7

_UPPER = re.compile(rb"[A-Z]+")
_MARKS = [b"!", b"|", b"*", b"#", b"$%&", b"@<>{}[]\\^~_=+", b".,;:", b"0123456789", b"\n"]


def features(text: str) -> list[float]:
    """Shape of a text: its length, the kinds of its characters, and how much its
    words and lines repeat.  All but the length are shares, so they do not grow
    with the text; an empty text has only zeros."""
    data = text.encode()
    words = data.split()
    if not words:
        return [0.0] * (len(_MARKS) + 9)
    n = len(words)
    counts = Counter(words)
    lines = data.split(b"\n")
    same_next = sum(map(bytes.__eq__, words, words[1:])) / n
    marks = [(len(data) - len(data.translate(None, mark))) / len(data) for mark in _MARKS]
    letters_upper = sum(map(len, _UPPER.findall(data))) / len(data)
    return [
        np.log1p(n), *np.sqrt([*marks, letters_upper, same_next]),
        1 - len(counts) / n, 1 - (len(counts) / n) ** 0.2, (counts.most_common(1)[0][1] - 1) / n,
        1 - len(set(lines)) / len(lines), len(data) / n / 10, max(map(len, counts)) / 100,
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def text_features(texts: pd.Series) -> pd.Series:
    return texts.map(features)


class PairwiseRanker:
    """Linear scores learned from preference pairs."""

    def __init__(self, good: np.ndarray, bad: np.ndarray):
        """Learn from feature rows of good and of bad documents.  Without either
        there are no pairs, and every document gets the middle score."""
        both = np.concatenate([good, bad])
        self.mean, self.scale = (both.mean(0), both.std(0) + 1e-6) if len(both) else (0.0, 1.0)
        self.weights, self.threshold = np.zeros(both.shape[1]), 0.0
        if not (len(good) and len(bad)):
            return
        draw = np.random.default_rng(SEED)
        winners, losers = (rows[draw.integers(0, len(rows), PAIRS)] for rows in (good, bad))
        pairs = (winners - losers) / self.scale
        for _ in range(NEWTON_STEPS):
            lost = 1 / (1 + np.exp(pairs @ self.weights))
            slope = pairs.T @ lost / len(pairs) - RIDGE * self.weights
            bend = (pairs * (lost * (1 - lost))[:, None]).T @ pairs / len(pairs) + RIDGE * np.eye(len(slope))
            step = np.linalg.solve(bend, slope)
            self.weights += step
            if np.abs(step).max() < 1e-6:
                break
        self.threshold = float(np.quantile(self.margins(both), len(bad) / len(both)))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) / self.scale @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; 0.5 is the threshold."""
        return 1 / (1 + np.exp(np.clip(self.threshold - self.margins(rows), -500, 500)))


def fit_quality(documents: DataFrame, labels: DataFrame) -> PairwiseRanker:
    """Fit on the labelled documents that are not held out.  Labels other than 0
    and 1 are ignored.  The chosen labels are at most ``LABELLED_AT_MOST`` rows
    of two numbers, which bounds what is broadcast."""
    ship_package(documents.sparkSession)
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & ~held_out())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LABELLED_AT_MOST)
    )
    rows = (
        documents.select("doc_id", whole_text().alias("_text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("quality", text_features("_text").alias("features"))
        .collect()
    )
    width = len(features(""))
    good, bad = (np.array([r.features for r in rows if r.quality == q]).reshape(-1, width) for q in (1, 0))
    return PairwiseRanker(good, bad)


def quality_score(model: PairwiseRanker, text: Column) -> Column:
    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([features(text) for text in texts]).reshape(len(texts), -1)))

    return score(text)


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document, one row per input
    row.  Null texts count as empty; empty texts get a score like any other.
    Where labels hold no pair of a good and a bad document, all score 0.5."""
    model = fit_quality(documents, labels)
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_score(model, whole_text()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model accepts, with their columns unchanged."""
    return documents.where(quality_score(fit_quality(documents, labels), whole_text()) >= 0.5)


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every stored document."""
    tables = (read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    return score_documents(*tables)
