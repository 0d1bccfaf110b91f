"""Merkle manifest of a document table: one hash for all, and a proof for each row.

The rows of a language are the leaves of its tree, in the order of their ids.  On
every level, each two neighbours are hashed into their parent; a last node without
a neighbour is hashed alone.  The roots of all languages are the leaves of one more
tree, whose root stands for the whole table.

A node lies in the row of its first leaf.  So on level k a node's sibling is 2^k
rows away, which a lag and a lead of that offset supply; the slot (first or second
child) says which of them counts, and the number of nodes whether there is one.
First children hash the parents, and the rows between them take over the sibling of
the node above them.  This works on blocks of rows of bounded size, all levels of a
block in one pass over its partition.  The tops of the blocks go through the same
steps again, so a language of any size never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailrisk.llm.tables import read_corpus_table
from tailrisk.workspace import materialize

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
# Levels in a block: it holds at most 2^10 rows.
BLOCK_LEVELS = 10
# monotonically_increasing_id() holds the partition above this many bits of position.
_ID_BITS = 33


def hashed(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(changed: dict[str, Column] | None = None) -> Column:
    """Hash of a row: each field is its length in bytes, a colon and its value, or ``-`` for null."""

    def field(name: str) -> Column:
        value = (changed or {}).get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return hashed(*map(field, FIELDS))


def placed_in(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """The rows with ``place``, their number from 0 in their tree, and ``size``, the
    tree's number of rows.  Rows are sorted over range partitions, and the counts of
    each partition say where the next one goes on."""
    ordered = materialize(
        rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumn("_at", F.monotonically_increasing_id())
    )
    part = F.shiftright("_at", _ID_BITS)
    earlier = Window.partitionBy(tree).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = ordered.groupBy(tree, part.alias("_part")).agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    runs = runs.select(
        tree, "_part", "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(tree)).alias("size"),
    )
    placed = ordered.withColumn("_part", part).join(runs, [tree, "_part"])
    return placed.withColumn("place", F.col("_before") + F.col("_at") - F.col("_first")).drop("_part", "_at", "_first", "_before")


def climbed(nodes: DataFrame, levels: int) -> DataFrame:
    """The nodes (tree, place, size, node, ...) with ``path``, their siblings on each
    level of their block, and ``top``, the block's hash.  A level where a node has no
    sibling holds an empty text; levels above the tree's root hold null."""
    nodes = nodes.withColumn("block", F.shiftright("place", levels))
    rows = Window.partitionBy("tree", "block").orderBy("place")
    node = "node"
    for level in range(levels):
        step = 2**level
        index = F.shiftright("place", level)
        count = F.shiftright(F.col("size") + (step - 1), level)
        sibling = F.when(index % 2 == 1, F.lag(node, step).over(rows)).when(index + 1 < count, F.lead(node, step).over(rows))
        is_node = (F.col("place") % step == 0) & (count > 1)
        nodes = nodes.withColumn(f"_sibling{level}", F.when(is_node, F.coalesce(sibling, F.lit(""))))
        parent = F.when(count > 1, hashed(F.col(node), F.col(f"_sibling{level}"))).otherwise(F.col(node))
        nodes = nodes.withColumn(f"_node{level}", F.when(F.col("place") % (2 * step) == 0, parent))
        node = f"_node{level}"
    so_far = rows.rowsBetween(Window.unboundedPreceding, 0)
    path = [F.last(f"_sibling{level}", ignorenulls=True).over(so_far) for level in range(levels)]
    top = F.first(node).over(so_far) if levels else F.col(node)
    made = [f"_{kind}{level}" for level in range(levels) for kind in ("sibling", "node")]
    return nodes.withColumns({"path": F.array(*path).cast("array<string>"), "top": top}).drop(*made)


def with_proofs(nodes: DataFrame) -> DataFrame:
    """The nodes (tree, place, size, node, ...) with ``path``, all their siblings from
    the lowest level up, and ``root``, their tree's hash."""
    most = nodes.agg(F.max("size")).first()[0] or 0
    levels = min(max(most - 1, 0).bit_length(), BLOCK_LEVELS)
    nodes = climbed(nodes, levels)
    if most <= 2**BLOCK_LEVELS:
        return nodes.withColumn("path", F.array_compact("path")).withColumnRenamed("top", "root").drop("block")
    tops = nodes.where(F.col("place") % 2**levels == 0).select(
        "tree", F.col("block").alias("place"), F.shiftright(F.col("size") + (2**levels - 1), levels).alias("size"),
        F.col("top").alias("node"),
    )
    above = with_proofs(materialize(tops)).select("tree", F.col("place").alias("block"), F.col("path").alias("_above"), "root")
    return (
        nodes.join(above, ["tree", "block"])
        .withColumn("path", F.concat(F.array_compact("path"), "_above"))
        .drop("block", "top", "_above")
    )


def folded(leaf: str, place: Column, path: str) -> Column:
    """The root that a leaf and its siblings lead to."""
    start = F.struct(F.col(leaf).alias("node"), place.cast("long").alias("place"))

    def up(at: Column, sibling: Column) -> Column:
        first = at["place"] % 2 == 0
        pair = F.when(first, F.concat(at["node"], sibling)).otherwise(F.concat(sibling, at["node"]))
        return F.struct(F.sha2(pair, 256).alias("node"), F.shiftright(at["place"], 1).alias("place"))

    return F.aggregate(path, start, up)["node"]


def manifest(documents: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified), one row per input row.

    ``received`` gives fields as a receiver of the table finds them, where they may
    differ: ``folded_root`` is the root that such a row leads to with the manifest's
    siblings, and ``verified`` says whether it is the true one.  ``proof_sha256`` is
    the hash of all siblings, from the leaf's own up to the root.

    Rows without a language form a tree of their own, which comes first.  Rows that
    repeat a doc_id are leaves next to each other, in the order of their hashes.
    Nulls and empty texts hash differently.  An empty table gives no rows; columns
    other than doc_id, source, lang, n_chars and text are not read.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = documents.select("doc_id", tree.alias("tree"), leaf_hash().alias("node"), leaf_hash(received).alias("_received"))
    rows = with_proofs(placed_in(materialize(leaves), "tree", ["doc_id", "node"]))
    rows = materialize(rows.withColumnRenamed("root", "subroot"))
    subroots = rows.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("_of"), F.col("subroot").alias("node"))
    upper = with_proofs(placed_in(subroots, "tree", ["_of"])).select(
        F.col("_of").alias("tree"), F.col("place").alias("_place"), F.col("path").alias("_above"), "root"
    )
    return (
        rows.join(upper, "tree")
        .withColumn("_subroot", folded("_received", F.col("place"), "path"))
        .withColumn("folded_root", folded("_subroot", F.col("_place"), "_above"))
        .select(
            "doc_id", F.col("node").alias("leaf"), "subroot", "root",
            F.sha2(F.array_join(F.concat("path", "_above"), ""), 256).alias("proof_sha256"),
            "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )


def manifest_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the stored documents, checked against a copy in which about every
    seventh document has a wrong ``n_chars``."""
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    received = {"n_chars": F.when(damaged, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    return manifest(read_corpus_table(spark, data_dir, "documents"), received)
