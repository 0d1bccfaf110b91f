"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions, gives every position
a probability for each language, and pools the positions of a document.  It is
trained in numpy by backpropagation through time on a bounded sample.  Texts
are read in windows of fixed length, each from a blank state, which bounds
memory and lets many windows run side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailrisk.llm.tables import held_out, read_corpus_table, whole_text
from tailrisk.workspace import ship_package

# The network is trained on at most this many documents of each language, and
# on one stretch of this many characters of each.
DOCUMENTS_PER_LANGUAGE = 400
LANGUAGES_AT_MOST = 200
SAMPLE_CHARS = 500
WINDOW = 64
UNITS = 12
BATCH = 256
EPOCHS = 6
RATE = 0.01
SEED = 11
WINDOWS_AT_ONCE = 1024
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def windows(data: bytes) -> np.ndarray:
    """Bytes in rows of WINDOW, the last one filled up with zero bytes."""
    rows = -(-len(data) // WINDOW)
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), "uint8").reshape(rows, WINDOW)


class Direction:
    """One direction of the network.  Gates stand side by side: update, reset, new state."""

    def __init__(self, draw: np.random.Generator):
        self.into = draw.normal(0, 0.3, (256, 3 * UNITS)).astype("float32")
        self.back = draw.normal(0, 0.3, (UNITS, 3 * UNITS)).astype("float32")

    def run(self, tokens: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step, (steps, windows, units); ``keep`` gets what
        backpropagation needs."""
        u = UNITS
        states = np.empty((*tokens.shape, u), "float32")
        state = np.zeros((tokens.shape[1], u), "float32")
        for t, token in enumerate(tokens):
            x = self.into[token]
            fed = state @ self.back
            gates = _sigmoid(x[:, : 2 * u] + fed[:, : 2 * u])
            new = np.tanh(x[:, 2 * u :] + gates[:, u:] * fed[:, 2 * u :])
            if keep is not None:
                keep.append((state, gates, new, fed[:, 2 * u :]))
            state = new + gates[:, :u] * (state - new)
            states[t] = state
        return states

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """The states that ``run`` gives, as (steps, units, windows).  Units stand
        first and results go to arrays that are used again, for speed.  With
        sigmoid(x) = (tanh(x / 2) + 1) / 2, the halves are put in the weights."""
        u, n = UNITS, tokens.shape[1]
        into, back = self.into.copy(), self.back.T * np.float32(0.5)
        into[:, : 2 * u] *= 0.5
        states, state = np.empty((len(tokens), u, n), "float32"), np.zeros((u, n), "float32")
        x, fed = np.empty((n, 3 * u), "float32"), np.empty((3 * u, n), "float32")
        gates, new, apart = fed[: 2 * u], np.empty((u, n), "float32"), np.empty((u, n), "float32")
        for token, following in zip(tokens, states):
            np.take(into, token, axis=0, out=x, mode="clip")
            np.matmul(back, state, out=fed)
            gates += x.T[: 2 * u]
            np.tanh(gates, out=gates)
            np.multiply(gates[u:], fed[2 * u :], out=new)
            new += fed[2 * u :]
            new += x.T[2 * u :]
            np.tanh(new, out=new)
            np.subtract(state, new, out=apart)
            np.add(state, new, out=following)
            apart *= gates[:u]
            following += apart
            following *= 0.5
            state = following
        return states

    def slopes(self, tokens: np.ndarray, kept: list, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weight tables, given those of the states."""
        u = UNITS
        into, back = np.zeros_like(self.into), np.zeros_like(self.back)
        carried = np.zeros_like(above[0])
        for t in range(len(tokens) - 1, -1, -1):
            state, gates, new, fed = kept[t]
            update, reset = gates[:, :u], gates[:, u:]
            slope = above[t] + carried
            d_new = slope * (1 - update) * (1 - new * new)
            d_update = slope * (state - new) * update * (1 - update)
            d_reset = d_new * fed * reset * (1 - reset)
            at_gates = np.concatenate([d_update, d_reset, d_new], 1)
            at_fed = np.concatenate([d_update, d_reset, d_new * reset], 1)
            for column in range(3 * u):
                into[:, column] += np.bincount(tokens[t], at_gates[:, column], 256)
            back += state.T @ at_fed
            carried = slope * update + at_fed @ self.back.T
        return into, back


class ByteLanguageModel:
    """Probabilities of the learned languages for every byte of a text."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        draw = np.random.default_rng(SEED)
        self.ways = [Direction(draw), Direction(draw)]
        self.out = draw.normal(0, 0.1, (2 * UNITS + 1, len(self.languages))).astype("float32")
        cut = [windows(text.encode()) for text in texts]
        if len(self.languages) > 1 and sum(map(len, cut)):
            labels = np.repeat(np.searchsorted(self.languages, languages), [len(w) for w in cut])
            self._train(np.concatenate(cut), labels, draw)

    def _train(self, rows: np.ndarray, labels: np.ndarray, draw: np.random.Generator) -> None:
        """Adam on the mean cross-entropy of all positions."""
        weights = [self.ways[0].into, self.ways[0].back, self.ways[1].into, self.ways[1].back, self.out]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        steps = 0
        for _ in range(EPOCHS):
            order = draw.permutation(len(rows))
            for at in range(0, len(rows), BATCH):
                chosen = order[at : at + BATCH]
                steps += 1
                pace = RATE * np.sqrt(1 - 0.999**steps) / (1 - 0.9**steps) / (1 + steps / 400)
                for w, slope, m, v in zip(weights, self._slopes(rows[chosen].T, labels[chosen]), first, second):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope * slope - v)
                    w -= pace * m / (np.sqrt(v) + 1e-8)

    def _slopes(self, tokens: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        kept: tuple[list, list] = ([], [])
        ahead = self.ways[0].run(tokens, kept[0])
        behind = self.ways[1].run(tokens[::-1], kept[1])[::-1]
        inputs = np.concatenate([ahead, behind, np.ones((*tokens.shape, 1), "float32")], 2)
        wrong = self._probabilities(inputs @ self.out)
        wrong[:, np.arange(len(labels)), labels] -= 1
        wrong *= (tokens != 0)[:, :, None] / np.float32(tokens.size)
        out = np.tensordot(inputs, wrong, ([0, 1], [0, 1]))
        above = wrong @ self.out.T
        return [
            *self.ways[0].slopes(tokens, kept[0], above[:, :, :UNITS]),
            *self.ways[1].slopes(tokens[::-1], kept[1], above[::-1, :, UNITS : 2 * UNITS]),
            out,
        ]

    @staticmethod
    def _probabilities(logits: np.ndarray) -> np.ndarray:
        odds = np.exp(logits - logits.max(-1, keepdims=True))
        odds /= odds.sum(-1, keepdims=True)
        return odds

    def position_probabilities(self, rows: np.ndarray) -> np.ndarray:
        """(positions, languages, windows) for rows of bytes."""
        tokens = np.ascontiguousarray(rows.T)
        odds = self.out[:UNITS].T @ self.ways[0].read(tokens)
        odds += self.out[UNITS:-1].T @ self.ways[1].read(tokens[::-1])[::-1]
        odds += self.out[-1][:, None]
        odds -= odds.max(1, keepdims=True)
        np.exp(odds, out=odds)
        odds /= odds.sum(1, keepdims=True)
        return odds

    def document_probabilities(self, texts: list[str]) -> np.ndarray:
        """Mean over all positions of each text, (texts, languages)."""
        cut = [windows(text.encode()) for text in texts]
        owner = np.repeat(np.arange(len(texts)), [len(w) for w in cut])
        rows = np.concatenate([*cut, np.zeros((0, WINDOW), "uint8")])
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(rows), WINDOWS_AT_ONCE):
            part = rows[at : at + WINDOWS_AT_ONCE]
            chances = self.position_probabilities(part)
            chances *= (part.T != 0)[:, None, :]
            pooled = chances.sum(0).T
            np.add.at(total, owner[at : at + WINDOWS_AT_ONCE], pooled)
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def fit_language(documents: DataFrame) -> ByteLanguageModel:
    """Train on documents with a language that are not held out."""
    text, spread = F.col("text"), F.xxhash64("doc_id")
    start = F.pmod(spread, F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(spread, "doc_id"))
    sample = (
        documents.where(F.col("lang").isNotNull() & text.isNotNull() & ~held_out())
        .select("doc_id", "lang", F.substr(text, start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"))
        .withColumn("_rank", rank)
        .where(F.col("_rank") <= DOCUMENTS_PER_LANGUAGE)
        .orderBy("_rank", "lang", "doc_id")
        .limit(DOCUMENTS_PER_LANGUAGE * LANGUAGES_AT_MOST)
    )
    rows = sample.select("lang", "text").collect()
    return ByteLanguageModel([r.text for r in rows], [r.lang for r in rows])


def identify_languages(documents: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document, one row per input
    row.  A text that is null or has no letter is ``und`` with score 0; so is
    every text if no language could be learned."""
    ship_package(documents.sparkSession)
    model = fit_language(documents)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            chances = model.document_probabilities(texts.tolist())
            best = chances.argmax(1)
            yield pd.DataFrame({"lang_pred": np.array(model.languages)[best], "score": chances.max(1)})

    rows = documents.select("doc_id", held_out().alias("held_out"), whole_text().alias("_text"))
    if not model.languages:
        return rows.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    has_letter = F.col("_text").rlike(r"\p{L}")
    rows = rows.select("doc_id", "held_out", has_letter.alias("_letter"), identify("_text").alias("_found"))
    return rows.select(
        "doc_id", "held_out",
        F.when(F.col("_letter"), F.col("_found.lang_pred")).otherwise(F.lit(UNKNOWN)).alias("lang_pred"),
        F.when(F.col("_letter"), F.least("_found.score", F.lit(1.0))).otherwise(F.lit(0.0)).alias("score"),
    )


def document_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every stored document."""
    return identify_languages(read_corpus_table(spark, data_dir, "documents"))
