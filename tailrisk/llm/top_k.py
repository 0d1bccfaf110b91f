"""Exact top-k search by distributed histogram selection.

Every query is scored against every candidate, block by block, and scores are
never stored.  A first pass counts each query's scores in a coarse histogram;
the bin that holds the k-th highest is then split again until it is one score
wide.  A last pass keeps what reaches that score and breaks ties by id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailrisk.llm.tables import read_corpus_table
from tailrisk.workspace import materialize, ship_package

QUERY_BLOCK = 1024
# Queries dealt to a task: a little less than four blocks, as dealing is not quite even.
QUERIES_DEALT = QUERY_BLOCK * 7 // 2
CANDIDATE_BLOCK = 2048
BIN_BITS = 8
BINS = 1 << BIN_BITS
BLOCK = "ids binary, vectors binary, size int, low binary"


def blocks(vectors: DataFrame, rows_at_once: int) -> DataFrame:
    """Rows (id, vector, low) packed into blocks of a fixed number of rows, which
    bounds what a block weighs.  Shorter vectors are filled up with zeros."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), rows_at_once):
                rows = batch.iloc[at : at + rows_at_once]
                matrix = np.zeros((len(rows), max(map(len, rows["vector"]))), "int64")
                for into, vector in zip(matrix, rows["vector"]):
                    into[: len(vector)] = vector
                packed = [rows["id"].to_numpy("int64").tobytes(), matrix.tobytes(), len(rows), rows["low"].to_numpy("int64").tobytes()]
                yield pd.DataFrame([packed], columns=["ids", "vectors", "size", "low"])

    return vectors.select("id", "vector", "low").mapInPandas(pack, BLOCK)


def dealt(queries: DataFrame, count: int) -> DataFrame:
    """About ``count`` queries, spread evenly over as many partitions as they fill.

    Each partition is scored against each part of the candidates by a task of its own.
    Many small ones would give nearly empty blocks, and a few large ones long tasks."""
    return queries.repartition(max(1, -(-count // QUERIES_DEALT)))


class Block:
    def __init__(self, ids: bytes, vectors: bytes, size: int, low: bytes):
        self.ids, self.low = np.frombuffer(ids, "int64"), np.frombuffer(low, "int64")
        self.vectors = np.frombuffer(vectors, "int64").reshape(size, -1)
        self.largest = int(np.abs(self.vectors).max(initial=0))


def block_scores(queries: Block, candidates: Block, no_score: int) -> np.ndarray:
    """Inner products, exact; a query's own row gets ``no_score``."""
    width = min(queries.vectors.shape[1], candidates.vectors.shape[1])
    bound = queries.largest * candidates.largest * max(width, 1)
    kind = "float32" if bound < 1 << 24 else "float64" if bound < 1 << 53 else "int64"
    scores = (queries.vectors[:, :width].astype(kind) @ candidates.vectors[:, :width].astype(kind).T).astype("int64")
    order = np.argsort(queries.ids)
    at = np.minimum(np.searchsorted(queries.ids, candidates.ids, sorter=order), len(order) - 1)
    own = queries.ids[order[at]] == candidates.ids
    scores[order[at[own]], np.flatnonzero(own)] = no_score
    return scores


def _scored(pairs: DataFrame, schema: str, no_score: int, use: Callable, done: Callable) -> DataFrame:
    """Apply ``use(queries, scores, candidates)`` to every pair of blocks and
    ``done()`` at the end of a task; both give frames."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packed = queries = None
        state: dict = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row[:4] != packed:
                    yield from done(queries, state)
                    packed, queries, state = row[:4], Block(*row[:4]), {}
                candidates = Block(*row[4:])
                yield from use(queries, block_scores(queries, candidates, no_score), candidates, state)
        yield from done(queries, state)

    return pairs.mapInPandas(score, schema)


def score_histograms(pairs: DataFrame, shift: int, no_score: int) -> DataFrame:
    """(query_id, bin, n): scores of each query by bins of 2^shift from its low."""

    def count(queries: Block, scores: np.ndarray, candidates: Block, state: dict) -> Iterator[pd.DataFrame]:
        bins = (scores - queries.low[:, None]) >> shift
        inside = (bins >= 0) & (bins < BINS)
        bins += np.arange(len(bins))[:, None] * BINS
        state["n"] = state.get("n", 0) + np.bincount(bins[inside], minlength=len(bins) * BINS)
        return iter(())

    def counted(queries: Block | None, state: dict) -> Iterator[pd.DataFrame]:
        if state:
            some = np.flatnonzero(state["n"])
            yield pd.DataFrame({"query_id": queries.ids[some // BINS], "bin": some % BINS, "n": state["n"][some]})

    rows = _scored(pairs, "query_id long, bin int, n long", no_score, count, counted)
    return rows.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))


def scores_from_low(pairs: DataFrame, k: int, no_score: int) -> DataFrame:
    """(query_id, vec_id, score) of the scores that reach a query's low.  Of one
    block, at most the first k by score and id can matter."""

    def keep(queries: Block, scores: np.ndarray, candidates: Block, state: dict) -> Iterator[pd.DataFrame]:
        q, c = np.nonzero((scores >= queries.low[:, None]) & (scores != no_score))
        order = np.lexsort((candidates.ids[c], -scores[q, c], q))
        q, c = q[order], c[order]
        first = np.arange(len(q)) - np.searchsorted(q, q) < k
        q, c = q[first], c[first]
        yield pd.DataFrame({"query_id": queries.ids[q], "vec_id": candidates.ids[c], "score": scores[q, c]})

    return _scored(pairs, "query_id long, vec_id long, score long", no_score, keep, lambda queries, state: iter(()))


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k candidates with the highest inner
    product for each query, all if there are fewer; equal scores rank by id.

    Both inputs have (id, vector array<long>).  A query's own id is no candidate
    for it.  Repeated query ids count once, with their least vector; repeated
    candidates each take a place.  Scores must fit in 62 bits.
    """
    ship_package(queries.sparkSession)
    bound = candidates.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0
    absolute_sum = F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + F.abs(x))
    reach, count = queries.agg(F.max(absolute_sum), F.count("*")).first()
    bits = -(-((bound * (reach or 0)).bit_length() + 1) // BIN_BITS) * BIN_BITS  # whole steps
    lowest = -(1 << (bits - 1))
    no_score = lowest - 1

    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    queries = queries.withColumns({"low": F.lit(lowest).cast("long"), "above": F.lit(0).cast("long")})
    queries = materialize(dealt(queries, count))
    packed = blocks(candidates.withColumn("low", F.lit(0).cast("long")), CANDIDATE_BLOCK)
    packed = materialize(packed.toDF(*[f"candidate_{c}" for c in packed.columns]))
    shift = bits
    while shift > 0:
        shift -= BIN_BITS
        # The query set, in blocks, against all rows, in blocks.
        pairs = blocks(queries, QUERY_BLOCK).crossJoin(packed)
        counts = score_histograms(pairs, shift, no_score).withColumnRenamed("query_id", "id")
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        reached = (
            counts.withColumn("_sum", F.sum("n").over(down))
            .join(queries.select("id", "above"), "id")
            .where(F.col("_sum") + F.col("above") >= k)
            .groupBy("id")
            .agg(F.max(F.struct("bin", (F.col("_sum") - F.col("n")).alias("over"))).alias("_at"))
        )
        # A query with fewer than k candidates reaches no bin and keeps its low.
        queries = queries.join(reached, "id", "left").select(
            "id", "vector",
            (F.col("low") + F.coalesce(F.col("_at.bin"), F.lit(0)).cast("long") * (1 << shift)).alias("low"),
            (F.col("above") + F.coalesce(F.col("_at.over"), F.lit(0))).alias("above"),
        )
        queries = materialize(dealt(queries, count))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = scores_from_low(blocks(queries, QUERY_BLOCK).crossJoin(packed), k, no_score)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def whole_vector(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component, or null for a vector that is null or
    holds a null, infinite or undefined component."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_vectors_job(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20, scale: int = 64) -> DataFrame:
    """The nearest stored vectors of every ``every``-th one, by integer inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), whole_vector(F.col("embedding"), scale).alias("vector")
    )
    vectors = vectors.where(F.col("vector").isNotNull())
    return exact_top_k(vectors.where(F.col("id") % every == 0), vectors, k)
