"""Exact duplicates by progressive refinement.

Texts are equal when they are identical after all ASCII white space is
deleted.  Candidates are narrowed in three steps, each over less content:
rows that share a length, then rows that also share a hash of the first
characters, then rows that share the full SHA-256.  Only survivors of the
second step are hashed in full.  Survivors are recognised in the scan itself
by a table of hash buckets whose size is fixed, so no text is shuffled; a
bucket hit by chance only costs one more full hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk.llm.tables import SPACES, read_corpus_table, whole_text
from tailrisk.workspace import materialize

PREFIX_CHARS = 128
# At most this many bucket numbers are broadcast (8 bytes each, so 2 MB).
BUCKETS = 1 << 18


def without_spaces(text: Column) -> Column:
    return F.translate(text, SPACES, "")


def duplicate_groups(documents: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, *carry), one row per input row.

    Of equal texts the row with the most characters in the original text stays,
    then the one with the smallest doc_id; ``keep_id`` names it.  Null texts
    count as empty, and all empty texts are equal.  Rows that repeat a doc_id
    with an equal text are marked alike.  ``carry`` adds columns computed from
    the input row; other input columns are not read.
    """
    carry = carry or {}
    text = whole_text()
    dense = without_spaces(text)
    key = (F.length(dense).alias("_length"), F.xxhash64(F.left(dense, F.lit(PREFIX_CHARS))).alias("_prefix"))

    keys = materialize(documents.select(*key).groupBy("_length", "_prefix").agg(F.count("*").alias("_rows")))
    shared_length = keys.groupBy("_length").agg(F.sum("_rows").alias("_n")).where("_n > 1").select("_length")
    suspects = keys.join(shared_length, "_length", "left_semi").where("_rows > 1")
    bucket = F.pmod(F.xxhash64("_length", "_prefix"), F.lit(BUCKETS))
    suspect_buckets = suspects.select(bucket.alias("_bucket")).distinct().withColumn("_suspect", F.lit(True))

    rows = documents.select(
        F.col("doc_id"), F.length(text).alias("_chars"), dense.alias("_dense"), *key,
        *[column.alias(f"_carry_{name}") for name, column in carry.items()],
    ).withColumn("_bucket", bucket)
    hashed = materialize(
        rows.join(F.broadcast(suspect_buckets), "_bucket", "left").select(
            "doc_id", "_chars", *[f"_carry_{name}" for name in carry],
            F.when(F.col("_suspect"), F.sha2(F.col("_dense"), 256)).alias("_hash"),
        )
    )
    groups = materialize(
        hashed.where("_hash IS NOT NULL")
        .groupBy("_hash")
        .agg(F.count("*").alias("_size"), F.min(F.struct((-F.col("_chars")).alias("c"), "doc_id")).alias("_best"))
        .where("_size > 1")
        .select("_hash", "_size", F.col("_best.doc_id").alias("_keep"))
    )
    grouped = hashed.where("_hash IS NOT NULL").join(groups, "_hash", "left")
    alone = hashed.where("_hash IS NULL").withColumns({"_size": F.lit(None).cast("long"), "_keep": F.lit(None).cast("long")})
    keep_id = F.coalesce("_keep", "doc_id")
    return grouped.unionByName(alone).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        *[F.col(f"_carry_{name}").alias(name) for name in carry],
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The input rows that stay, with their columns unchanged."""
    dropped = duplicate_groups(documents).where(~F.col("kept")).select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with the copy of it that stays, and the digest of its text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return duplicate_groups(documents, {"text_sha256": F.sha2(without_spaces(whole_text()), 256)})


EXACT_DUPLICATES_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), g AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM d
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM g
"""
