"""Near-duplicate documents: similarity sketches, banding, exact confirmation.

A document is the set of its distinct word shingles.  Its sketch comes from
fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017): in every round
each shingle is thrown into one hashed bin, a bin keeps the least value of the
first round that reaches it, and from round ``COORDINATES`` on all shingles go
to one given bin, so every coordinate is filled.  A long text needs two or
three rounds instead of one pass for each coordinate.

Documents whose sketches agree on a whole band meet in a bucket.  Buckets may
hold a large share of all documents, so their pairs are not listed.  First each
document is compared with the one that meets most others in its buckets, which
is as a rule the text that the others were copied from.  Links are confirmed on
the full shingle sets, and linked documents join one component.  Members of one
component need no further comparison.  Where a bucket still has several, its
members differ from their common text by shingles that few others hold.  Two of
them can only be linked if they share some of these or have hardly any, so each
such rare shingle becomes a bucket of its own, and most documents leave the
large ones.  In every bucket a few leaders are then compared with all others,
until one component is left.  The first leaders come from the largest component,
which most others join; later ones are those that did not.  So every pair that
shares a bucket is compared, already connected, or known to be too different.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailrisk.llm.components import connected_components
from tailrisk.llm.tables import read_corpus_table, whole_text
from tailrisk.workspace import materialize, ship_package

# Two sets of similarity 0.8 share no band with a chance of (1 - 0.8^5)^32, about 3 in a million.
BAND_ROWS = 5
BANDS = 32
COORDINATES = BANDS * BAND_ROWS
TEXTS_AT_ONCE = 256
# In buckets of up to this many documents all of them lead at once.
SMALL_BUCKET = 8
# A shingle is rare if SMALL_BUCKET documents hold it at most, or this part of the largest bucket of its holders.
RARE_PART = 4
# Bits of the table that tells in a scan which documents are compared: 8 MB.
BITMAP_BITS = 2**26


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit finalizer: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words.  A-Z are
    lower-cased and words end at ASCII white space.  A text of fewer words is
    one run; a text without words has none."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in text.encode().lower().split()], "uint64")
    if not len(hashes):
        return hashes
    runs = max(len(hashes) - words + 1, 1)
    combined = np.zeros(runs, "uint64")
    for k in range(min(words, len(hashes))):
        combined = mixed(combined * np.uint64(3) + hashes[k : k + runs])
    return np.unique(combined)


def sketches(sets: list[np.ndarray], coordinates: int = COORDINATES) -> np.ndarray:
    """Sketch of every non-empty set, one row each; equal coordinates of two
    sketches estimate the similarity of their sets."""
    shingles = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    empty = np.uint64(2**64 - 1)
    sketch = np.full(len(sets) * coordinates, empty)
    open_bins = np.full(len(sets), coordinates)
    for step in range(2 * coordinates):
        value = mixed(shingles + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = value % np.uint64(coordinates) if step < coordinates else np.uint64(step - coordinates)
        slot = owner * coordinates + np.asarray(place).astype("int64")
        free = sketch[slot] == empty
        slot, value = slot[free], value[free] // np.uint64(coordinates) // np.uint64(1024) * np.uint64(1024) + np.uint64(step)
        np.minimum.at(sketch, slot, value)
        filled = np.unique(slot)
        open_bins -= np.bincount(filled // coordinates, minlength=len(sets))
        going = open_bins[owner] > 0
        if not going.all():
            shingles, owner = shingles[going], owner[going]
        if not len(shingles):
            break
    return sketch.reshape(len(sets), coordinates)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    rows = sketch.reshape(len(sketch), -1, BAND_ROWS)
    keys = np.broadcast_to(np.arange(rows.shape[1], dtype="uint64"), rows.shape[:2])
    for k in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(3) + rows[:, :, k])
    return keys.view("int64")


def sketched(documents: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, bands); set_id is equal for equal sets."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.iloc[at : at + TEXTS_AT_ONCE]
                sets = [shingle_set(text, words) for text in rows["text"]]
                full = [s for s in sets if len(s)]
                bands = iter(band_keys(sketches(full)) if full else [])
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].to_numpy(),
                    "n_shingles": [len(s) for s in sets],
                    "set_id": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "bands": [next(bands) if len(s) else np.zeros(0, "int64") for s in sets],
                })

    return documents.select("doc_id", whole_text().alias("text")).mapInPandas(
        sketch, "doc_id long, n_shingles long, set_id binary, bands array<long>"
    )


def shingle_sets(documents: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles): the full sets, as 64-bit hashes."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.iloc[at : at + TEXTS_AT_ONCE]
                hashes = [shingle_set(text, words).view("int64") for text in rows["text"]]
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "shingles": hashes})

    return documents.select("doc_id", whole_text().alias("text")).mapInPandas(sets, "doc_id long, shingles array<long>")


def among(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose doc_id is chosen, and few others: they are told apart in the
    scan by a bitmap of hashed ids, whose size is fixed, so no text is shuffled."""
    place = lambda: F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_BITS)) + 1
    bits = chosen.groupBy(F.bitmap_bucket_number(place()).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place())).alias("_bits")
    )
    at = F.bitmap_bit_position(place())
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        documents.join(F.broadcast(bits), F.bitmap_bucket_number(place()) == F.col("_part"))
        .where(F.getbit(byte, (at % 8).cast("int")) == 1)
        .drop("_part", "_bits")
    )


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    common = F.size(F.array_intersect("_left", "_right"))
    either = F.size("_left") + F.size("_right") - common
    return materialize(
        pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_right")), "b")
        .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_left")), "a")
        .where(common * 100 >= either * percent)
        .select("a", "b")
    )


def _ordered_pair(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def bucket_members(classes: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, bucket, meets) for every bucket of several documents;
    ``meets`` counts the members of all buckets of a document."""
    in_buckets = classes.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = in_buckets.groupBy("bucket").agg(F.count("*").alias("_size")).where("_size > 1")
    members = materialize(in_buckets.join(shared, "bucket"))
    meets = members.groupBy("doc_id").agg(F.sum("_size").alias("meets"))
    return materialize(members.drop("_size").join(meets, "doc_id"))


def pairs_with_centre(members: DataFrame) -> DataFrame:
    """Each document with the member of its buckets that meets most others."""
    centre = F.max(F.struct("meets", (-F.col("doc_id")).alias("minus_id"))).alias("_centre")
    centres = members.groupBy("bucket").agg(centre)
    nearest = members.join(centres, "bucket").groupBy("doc_id").agg(F.max("_centre").alias("_centre"))
    return nearest.select("doc_id", (-F.col("_centre.minus_id")).alias("_other")).where("doc_id != _other").select(
        *_ordered_pair("doc_id", "_other")
    ).distinct()


def shares_enough(percent: int, least_partner: Column | int = 0) -> Column:
    """Whether ``most_shared`` shingles can be enough for a link with a document
    that has ``least_partner`` shingles or more."""
    smallest = F.greatest(F.lit(least_partner), F.ceil(F.col("n_shingles") * percent / 100))
    return F.col("most_shared") * (100 + percent) >= (F.col("n_shingles") + smallest) * percent


def with_rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The members of the buckets, and those of new buckets: one for each rare shingle
    that members of several components hold.  ``most_shared`` is the number of shingles
    that a document can share with another one that it must be compared with in this bucket.

    Shingles have one order, from rare to frequent.  Two documents meet in the bucket of
    the first that they share, so neither shares those that precede it in its own set.
    Documents without a rare shingle in common can share frequent ones only; they
    meet in the buckets that they had.  Shingles that only one component holds count
    in this order, but need no bucket: their holders are connected already.  Nor does
    a document go to buckets so late in its order that too few shingles are left."""
    documents = members.groupBy("doc_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.max("bucket_size").alias("_group"), F.first("component").alias("_of")
    )
    shingles = among(sets, documents).join(documents, "doc_id").select(
        "doc_id", "n_shingles", "_group", "_of", F.explode("shingles").alias("bucket")
    )
    rare = (
        shingles.groupBy("bucket")
        .agg(
            F.count("*").alias("_holders"), F.max("_group").alias("_group"),
            (F.min("_of") < F.max("_of")).alias("_open"),
        )
        .where(F.col("_holders") <= F.greatest(F.lit(SMALL_BUCKET), F.col("_group") / RARE_PART))
        .drop("_group")
    )
    of_document = Window.partitionBy("doc_id")
    held = materialize(
        shingles.drop("_group", "_of").join(rare, "bucket")
        .withColumn("_before", F.row_number().over(of_document.orderBy("_holders", "bucket")) - 1)
        .withColumn("_rare", F.count("*").over(of_document))
        .withColumn("most_shared", F.col("n_shingles") - F.col("_before"))
        .where((F.col("_before") == 0) | (F.col("_open") & shares_enough(percent)))
        .select("bucket", "doc_id", "n_shingles", "most_shared", "_before", "_rare", "_open")
    )
    free_shuffle_files(sets.sparkSession)
    frequent = members.join(held.where("_before = 0").select("doc_id", "_rare"), "doc_id", "left").select(
        "bucket", "doc_id", "n_shingles", (F.col("n_shingles") - F.coalesce("_rare", F.lit(0))).alias("most_shared")
    )
    return frequent.unionByName(held.where("_open").select("bucket", "doc_id", "n_shingles", "most_shared"))


def unsettled(members: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """The members, with their component, of buckets that hold several components,
    without those that no other member of the bucket can be linked with."""
    members = members.join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    members = materialize(members)
    parts = members.groupBy("bucket", "component").agg(F.count("*").alias("_n"), F.min("n_shingles").alias("_least"))
    buckets = (
        parts.groupBy("bucket")
        .agg(
            F.count("*").alias("_parts"), F.sum("_n").alias("bucket_size"), F.min("_least").alias("_least"),
            F.max(F.struct("_n", "component")).alias("_main"),
        )
        .where("_parts > 1")
        .select("bucket", "bucket_size", "_least", F.col("_main.component").alias("main"))
    )
    return members.join(buckets, "bucket").where(shares_enough(percent, F.col("_least"))).drop("_least")


def pairs_with_leaders(
    members: DataFrame, leaders_at_most: int, from_main: bool, percent: int
) -> tuple[DataFrame, DataFrame]:
    """(pairs to compare, leaders by bucket).  Leaders come from the bucket's main
    component first, or else from outside it first.  Those with the fewest rare shingles
    lead: they are closest to the text that the others were copied from."""
    in_main = F.col("component") == F.col("main")
    order = [F.desc(in_main) if from_main else in_main, F.col("n_shingles") - F.col("most_shared"), F.col("doc_id")]
    leaders = materialize(
        members.withColumn("_rank", F.row_number().over(Window.partitionBy("bucket").orderBy(*order)))
        .where(F.col("_rank") <= max(leaders_at_most, SMALL_BUCKET))
        .where((F.col("_rank") <= leaders_at_most) | (F.col("bucket_size") <= SMALL_BUCKET))
        .select(
            "bucket", F.col("doc_id").alias("_leader"), F.col("n_shingles").alias("_n"),
            F.col("component").alias("_of"), F.col("most_shared").alias("_shared"),
        )
    )
    pairs = (
        members.join(leaders, "bucket")
        .where(F.col("component") != F.col("_of"))
        .where(F.least("most_shared", "_shared") * (100 + percent) >= (F.col("n_shingles") + F.col("_n")) * percent)
        .select(*_ordered_pair("doc_id", "_leader"))
        .distinct()
    )
    return pairs, leaders.select("bucket", F.col("_leader").alias("doc_id"))


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that nothing refers to any more,
    and their checkpoints where it is set to.  It does so when its driver collects
    garbage, which may not happen for half an hour, while every step leaves more of
    them.  Python's frames refer to Spark's in cycles, so Python has to collect first."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def joined(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links are known."""
    free_shuffle_files(links.sparkSession)
    if links.isEmpty():
        return components
    return connected_components(links.unionByName(components.select(F.col("doc_id").alias("a"), F.col("component").alias("b"))))


def near_duplicate_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per input row.

    Documents are linked when the sets of their ``words``-word shingles have a
    Jaccard similarity of ``percent`` per cent or more.  ``component_id`` is the
    smallest doc_id that links lead to, and that document alone is kept.
    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows that repeat a doc_id are one document.  Other columns are not read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = materialize(sketched(documents, words))
    # Equal sets are one class, known by its smallest doc_id.
    classes = materialize(
        rows.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    )
    # Bands are most of both tables and are needed for the buckets only.
    rows = materialize(rows.drop("bands"))
    free_shuffle_files(spark)
    members = bucket_members(classes)
    classes = materialize(classes.select("set_id", "doc_id"))
    free_shuffle_files(spark)
    sets = materialize(shingle_sets(among(documents.select("doc_id", "text"), members), words))
    free_shuffle_files(spark)

    components = connected_components(confirmed_links(pairs_with_centre(members), sets, percent))
    free_shuffle_files(spark)
    members = unsettled(members.withColumn("most_shared", F.col("n_shingles")), components, percent)
    members = materialize(with_rare_shingles(materialize(members), sets, percent))
    free_shuffle_files(spark)
    # One document of each bucket's largest component leads first.
    leaders_at_most, from_main = 1, True
    while not (left := materialize(unsettled(members, components, percent))).isEmpty():
        pairs, leaders = pairs_with_leaders(left, leaders_at_most, from_main, percent)
        components = joined(components, confirmed_links(pairs, sets, percent))
        members = left.join(leaders, ["bucket", "doc_id"], "left_anti").drop("component", "bucket_size", "main")
        leaders_at_most, from_main = SMALL_BUCKET if from_main else 4 * leaders_at_most, False

    component_of = materialize(
        classes.join(components, "doc_id", "left").select("set_id", F.coalesce("component", "doc_id").alias("component_id"))
    )
    linked = rows.where("n_shingles > 0").join(component_of, "set_id")
    alone = rows.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return linked.select(columns).unionByName(alone.select(columns)).withColumn("kept", F.expr("doc_id = component_id"))


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The kept document of every component, with its columns unchanged."""
    dropped = near_duplicate_components(documents, words, percent).where(~F.col("kept")).select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all stored documents, on four-word shingles."""
    return near_duplicate_components(read_corpus_table(spark, data_dir, "documents"), words=4)
