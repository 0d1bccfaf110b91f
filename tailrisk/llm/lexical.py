"""Ranked lexical search with hashed max-sketches.

A document's impact for a term is what one occurrence of the term in a query adds
to its score.  Its sketch folds these impacts into a fixed number of coordinates:
each term belongs to one, and a coordinate keeps the greatest impact of its terms.
Adding up the coordinates of a query's terms gives a score that the document can't
exceed.  The bounds of a batch of documents for all queries are one matrix product.
A query then has the documents scored exactly in descending order of their bounds,
until no bound reaches the least score that is still among its best.

Every task keeps the best documents of its own rows, so texts are never shuffled.
Queries are taken in blocks of bounded size, which are sent to all tasks.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailrisk.llm.tables import read_corpus_table, whole_text
from tailrisk.workspace import ship_package

COORDINATES = 2048
TEXTS_AT_ONCE = 1024
# Characters of query text in one block.
BLOCK_CHARACTERS = 1_000_000
# Documents of a batch that are scored before a query's threshold is looked at again.
SCORED_AT_ONCE = 64

# A term is a run of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms(text: str) -> list[bytes]:
    """All terms of a text in order, with A-Z in lower case."""
    return text.encode().translate(_TERM_BYTES).split()


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[int | None, Counter]]]:
    """(item_id, terms with their counts) of all queries, a block at a time.  Of
    rows that repeat an item_id, the one with the greatest text counts."""
    block, size = [], 0
    for item_id, text in queries.groupBy("item_id").agg(F.max("text")).sort("item_id").toLocalIterator():
        block.append((item_id, Counter(terms(text or ""))))
        size += len(text or "")
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def corpus_statistics(documents: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with at least one term, all their terms, and for each term of the
    vocabulary the documents that hold it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holders, filled, length = np.zeros(len(vocabulary), "int64"), 0, 0
        for batch in batches:
            for text in batch["text"]:
                words = terms(text)
                filled, length = filled + bool(words), length + len(words)
                holders[[vocabulary[w] for w in vocabulary.keys() & words]] += 1
        term = np.flatnonzero(holders)
        yield pd.DataFrame({"term": [-1, -2, *term], "n": [filled, length, *holders[term]]})

    rows = documents.select(whole_text().alias("text")).mapInPandas(count, "term int, n long")
    totals = {r.term: r.n for r in rows.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return totals.get(-1, 0), totals.get(-2, 0), np.array([totals.get(t, 0) for t in range(len(vocabulary))], "int64")


class BatchSearch:
    """Searches documents batch by batch for the best ones of each query."""

    def __init__(self, block: list[Counter], vocabulary: dict[bytes, int], statistics: tuple[int, int, np.ndarray], k: int, coordinates: int):
        self.vocabulary, self.k, self.coordinates = vocabulary, k, coordinates
        self.documents, self.length, holders = statistics
        self.weight = np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(n) + 1))) for n in holders], "int64")
        self.coordinate = np.array([zlib.crc32(term) % coordinates for term in vocabulary], "int64")
        self.terms = [np.array([vocabulary[t] for t in query], "int64") for query in block]
        self.repeats = [np.array(list(query.values()), "int64") for query in block]
        self.lookup = np.zeros((coordinates, len(block)))
        for q, (term, times) in enumerate(zip(self.terms, self.repeats)):
            np.add.at(self.lookup[:, q], self.coordinate[term], times)
        self.best_ids = [np.zeros(0, "int64") for _ in block]
        self.best_scores = [np.zeros(0, "int64") for _ in block]

    def impacts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, term, impact) of the query terms in each text, in that order."""
        keys, normal = [], np.zeros(len(texts), "int64")
        for row, text in enumerate(texts):
            words = terms(text)
            normal[row] = 75 + 25 * len(words) * self.documents // max(self.length, 1)
            keys += [row * len(self.vocabulary) + t for t in map(self.vocabulary.get, words) if t is not None]
        key, times = np.unique(np.array(keys, "int64"), return_counts=True)
        row, term = np.divmod(key, max(len(self.vocabulary), 1))
        return row, term, self.weight[term] * (1_000_000_000 * times // (1000 * times + 12 * normal[row]))

    def add(self, ids: np.ndarray, texts: list[str]) -> None:
        row, term, impact = self.impacts(texts)
        sketch = np.zeros((len(texts), self.coordinates))
        np.maximum.at(sketch, (row, self.coordinate[term]), impact)
        bounds = sketch @ self.lookup  # whole numbers below 2^53, so the sums are exact
        table = np.append(row * len(self.vocabulary) + term, -1)  # the last entry stands for absent terms
        impact = np.append(impact, 0)
        for q in range(len(self.terms)):
            self._rescore(q, ids, bounds[:, q], table, impact)

    def _least(self, q: int) -> int:
        """The least score with which a document can be among the query's best."""
        return max(int(self.best_scores[q][-1]), 1) if len(self.best_scores[q]) == self.k else 1

    def _rescore(self, q: int, ids: np.ndarray, bounds: np.ndarray, table: np.ndarray, impact: np.ndarray) -> None:
        likely = np.flatnonzero(bounds >= self._least(q))
        likely = likely[np.argsort(-bounds[likely], kind="stable")]
        for at in range(0, len(likely), SCORED_AT_ONCE):
            rows = likely[at : at + SCORED_AT_ONCE]
            rows = rows[bounds[rows] >= self._least(q)]
            if not len(rows):
                return
            key = rows[:, None] * len(self.vocabulary) + self.terms[q]
            place = np.searchsorted(table[:-1], key)
            place[table[place] != key] = len(table) - 1
            scores = (impact[place] * self.repeats[q]).sum(axis=1)
            found = np.append(self.best_ids[q], ids[rows[scores > 0]])
            scores = np.append(self.best_scores[q], scores[scores > 0])
            order = np.lexsort((found, -scores))[: self.k]
            self.best_ids[q], self.best_scores[q] = found[order], scores[order]


def _best_documents(documents: DataFrame, block: list[tuple[int | None, Counter]], k: int, coordinates: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(query for _, query in block))))}
    statistics = corpus_statistics(documents, vocabulary)
    items = [item_id for item_id, _ in block]
    queries = [query for _, query in block]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = BatchSearch(queries, vocabulary, statistics, k, coordinates)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.iloc[at : at + TEXTS_AT_ONCE]
                best.add(rows["doc_id"].to_numpy(), rows["text"].tolist())
        for item_id, ids, scores in zip(items, best.best_ids, best.best_scores):
            item = pd.array([item_id] * len(ids), "Int64")
            yield pd.DataFrame({"item_id": item, "doc_id": ids, "score": scores})

    found = documents.select("doc_id", whole_text().alias("text")).mapInPandas(search, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def ranked_search(documents: DataFrame, queries: DataFrame, k: int = 20, coordinates: int = COORDINATES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of every query.

    With N documents that hold a term, L terms in them, n terms in a document, and
    df documents that hold a given term, the term's weight w is
    floor(1000 ln((2N + 2) / (2df + 1))).  A document in which it occurs tf times
    gains w ((10^9 tf) div (1000 tf + 12 (75 + (25 n N) div L))) for each of its
    occurrences in the query.  Equal scores rank by doc_id, and only documents with
    a score above 0 are returned, so a query without known terms has none.

    Null and empty texts hold no terms.  Rows that repeat a doc_id are each ranked;
    of queries that repeat an item_id, the one with the greatest text counts.
    More ``coordinates`` give tighter bounds; the results are the same.
    """
    ship_package(documents.sparkSession)
    blocks = [_best_documents(documents, block, k, coordinates) for block in query_blocks(queries)]
    if not blocks:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, blocks).select("item_id", "rank", "doc_id", "score")


def benchmark_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 stored documents that match each benchmark item best."""
    return ranked_search(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
