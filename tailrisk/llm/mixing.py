"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words.  A document may be taken up to
``MOST_COPIES`` times, as if by that many flips of a fair coin, and the flips
are tilted as little as possible, in relative entropy, for the source's
expected words to meet its target.  The convex dual has one multiplier per
source: a document's expected copies are 2 * sigmoid(multiplier * tilt), where
tilt = size / (size + mean size of the source), since a document weighs in the
entropy by its size plus that mean.  Newton's method finds all multipliers
together, over counts of documents by source and size.  Running sums of
the expected copies are then rounded, over each source's documents in order of
size and hash, which leaves an error of about one document.  That is put right
with a few single documents per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailrisk.llm.tables import WORD, read_corpus_table, whole_text
from tailrisk.operators.ranking import rank_by
from tailrisk.workspace import materialize

# Weights go to the sources in order, over and over.
WEIGHTS = (5, 2, 1)
BUDGET_PERCENT = 150
MOST_COPIES = 2
NEWTON_STEPS = 40
PRECISION = 1e-9
CORRECTIONS = 6
HASH_BITS = 64
PART_BITS = 6


def shared_targets(sources: DataFrame, budget_percent: int = BUDGET_PERCENT) -> DataFrame:
    """(source, source_size, weight) with each source's ``target`` words.

    All sources share ``budget_percent`` of all words by weight.  A target stops
    at ``MOST_COPIES`` times its source's size; the excess is shared again by
    weight among the others until no target is above.
    """
    limit = F.col("source_size") * MOST_COPIES
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    budget, share = total * budget_percent / 100, 0.0
    while True:
        full = F.col("weight") * share >= limit
        at_limit, open_weight = sources.agg(
            F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        new_share = (budget - at_limit) / open_weight if open_weight else share
        if new_share <= share:
            return sources.withColumn("target", F.least(F.col("weight") * share, limit).cast("double"))
        share = new_share


def _key():
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("none")).alias("key")


def _sigmoid(x):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def balanced_multipliers(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """(key, mean_size, multiplier): the dual solution for every source.

    ``sizes`` counts documents (n) by source key and size.  Each step is one sum per
    source.  A step that would leave the interval known to hold the solution is
    replaced by the interval's middle.
    """
    share = F.col("target") / (F.col("source_size") * MOST_COPIES)
    state = materialize(
        targets.where("source_size > 0").select(
            "key", "target", (F.col("source_size") / F.col("documents")).alias("mean_size"),
            F.when(share >= 1 - PRECISION, F.lit(float("inf"))).otherwise(F.log(share / (1 - share)) * 1.5).alias("multiplier"),
            F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"),
        )
    )
    for _ in range(NEWTON_STEPS):
        tilt = F.col("size") / (F.col("size") + F.col("mean_size"))
        chance = _sigmoid(F.col("multiplier") * tilt)
        words = F.col("n") * F.col("size") * MOST_COPIES
        sums = (
            sizes.join(state, "key")
            .groupBy("key")
            .agg(F.sum(words * chance).alias("_words"), F.sum(words * chance * (1 - chance) * tilt).alias("_slope"))
        )
        met = state.join(sums, "key").withColumn("_over", F.col("_words") - F.col("target"))
        low = F.when(F.col("_over") < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(F.col("_over") > 0, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - F.try_divide("_over", "_slope")
        middle = (low + high) / 2
        done = (F.col("multiplier") == float("inf")) | (F.abs("_over") <= F.col("target") * PRECISION)
        state = materialize(
            met.select(
                "key", "target", "mean_size", low.alias("low"), high.alias("high"),
                F.when(done, F.col("multiplier"))
                .when((newton > low) & (newton < high), newton)
                .otherwise(middle).alias("multiplier"),
                done.alias("done"),
            )
        )
        if state.where(~F.col("done")).isEmpty():
            break
        state = state.drop("done")
    return state.select("key", "mean_size", "multiplier")


def _left_over(plan: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the words still missing (above 0) or taken too many."""
    taken = plan.groupBy("key").agg(F.sum(F.col("size") * F.col("copies")).alias("_taken"))
    return targets.join(taken, "key").select("key", (F.col("target") - F.col("_taken")).alias("_missing"))


def mix_sources(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies), one row per input row.

    Sizes count words; null texts have none.  Sources take their weights in code
    point order, null last as a source of its own.  ``copies`` is 0, 1 or 2 and
    depends only on the rows, so that reruns agree.  Documents without words are
    taken about once.  Other columns are not read.
    """
    rows = materialize(
        documents.select("doc_id", "source", _key(), F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"))
    )
    sizes = materialize(rows.groupBy("key", "source", "size").agg(F.count("*").alias("n")))
    sources = sizes.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("documents"))
    ranked = rank_by(sources, [F.col("source").asc_nulls_last()], "_rank")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.col("_rank") - 1) % len(WEIGHTS) + 1).cast("int"))
    targets = materialize(shared_targets(materialize(ranked.withColumn("weight", weight))))
    multipliers = balanced_multipliers(sizes, targets)

    tilt = F.try_divide("size", F.col("size") + F.col("mean_size"))
    rate = (
        F.when(F.col("size") == 0, F.lit(1.0))
        .when(F.col("multiplier") == float("inf"), F.lit(float(MOST_COPIES)))
        .otherwise(MOST_COPIES * _sigmoid(F.col("multiplier") * tilt))
    )
    # Documents of one size are numbered in parts by hash, so that no task has to sort them all.
    group = ["key", "size", "part"]
    placed = rows.withColumn("hash", F.xxhash64("doc_id")).withColumn("part", F.shiftright("hash", HASH_BITS - PART_BITS))
    before = Window.partitionBy("key").orderBy("size", "part").rowsBetween(Window.unboundedPreceding, -1)
    groups = (
        placed.groupBy(*group).agg(F.count("*").alias("n")).join(multipliers, "key", "left")
        .select(*group, "n", rate.alias("rate"))
        .select(*group, "rate", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(before), F.lit(0.0)).alias("before"))
    )
    placed = placed.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("hash", "doc_id")))
    rounded = [F.floor(F.col("before") + place * F.col("rate") + 0.5) for place in (F.col("place"), F.col("place") - 1)]
    copies = F.least(rounded[0] - rounded[1], F.lit(MOST_COPIES)).cast("int")
    plan = materialize(placed.join(groups, group).select("doc_id", "key", "size", copies.alias("copies")))
    for _ in range(CORRECTIONS):
        rest = materialize(_left_over(plan, targets))
        joined = plan.join(rest, "key")
        room = F.when(F.col("_missing") > 0, F.col("copies") < MOST_COPIES).otherwise(F.col("copies") > 0)
        gap = F.abs(F.abs("_missing") - F.col("size"))
        # One more or one fewer copy of the document whose size fits best, if that helps.
        chosen = (
            joined.where(room & (gap < F.abs("_missing")))
            .groupBy("key", "_missing")
            .agg(F.min(F.struct(gap.alias("gap"), "doc_id")).alias("_best"))
            .select(F.col("_best.doc_id").alias("_changed"), F.signum("_missing").cast("int").alias("_by"))
        )
        chosen = materialize(chosen)
        if chosen.isEmpty():
            break
        plan = materialize(
            plan.join(chosen, plan["doc_id"] == chosen["_changed"], "left").select(
                "doc_id", "key", "size", (F.col("copies") + F.coalesce("_by", F.lit(0))).alias("copies")
            )
        )
    return plan.join(targets.select("key", "source", "source_size", "target"), "key").select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def take_mix(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, each as often as the mix takes it."""
    copies = mix_sources(documents).select("doc_id", F.col("copies").alias("_copies")).where("_copies > 0")
    names = [F.col(f"`{c}`") for c in documents.columns]
    return documents.join(copies.distinct(), "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*names)


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each stored document the mix takes, beside its source's target."""
    mix = mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
