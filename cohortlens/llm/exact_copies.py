"""Exact duplicates: equal texts under white-space removal, with one row of each group kept.

Rows are grouped by a 128-bit content hash together with the text itself, so the bytes are
compared inside each hash group and a collision of hashes never merges two texts. Copies are
combined before the shuffle, and each row finds its group again by two digests, not by text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def content_hash(text: Column) -> Column:
    """The 128-bit hash that texts are grouped by."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, hashed=content_hash) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` of the text without white space.

    The longest original text stays, of equally long ones that with the smallest ``doc_id``. A
    null text is empty, and all texts without a visible character are one group. ``hashed``
    maps a text to its grouping hash; results do not depend on it.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, "").alias("bare"))
    rows = rows.select("doc_id", "n_chars", "bare", hashed(F.col("bare")).alias("hash"),
                       F.unhex(F.sha2("bare", 256)).alias("digest"))
    groups = (rows.groupBy("hash", "bare", "digest")
              .agg(F.max(F.struct("n_chars", (-F.col("doc_id")).alias("before"))).alias("best"),
                   F.count("*").alias("group_size"))
              .select("hash", "digest", (-F.col("best.before")).alias("keep_id"), "group_size"))
    return (rows.select("doc_id", "hash", "digest").join(groups, ["hash", "digest"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    return exact_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
