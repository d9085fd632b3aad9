"""Importance resampling: draw the documents that read most like a target collection.

Every run of up to ``max_words`` words is a feature, hashed into a fixed number of buckets. A
bucket's gain is the log ratio of its frequency in the target to that in the corpus. A document's
weight is the mean gain of its features; Gumbel noise drawn from its id turns the highest scores
into a sample without replacement, in which a document's chance grows with its weight.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.batches import id_and_text, utf8
from cohortlens.session import cut_lineage

BUCKETS = 10_000
MAX_WORDS = 1
# Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
# Words are made of digits, letters and all that isn't ASCII. A-Z become a-z, all else a blank.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _patterns(max_words: int) -> list[regex.Pattern]:
    """One pattern for each number of words; blanks or the text's ends stand around a match."""
    return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % more) for more in range(max_words)]


def feature_buckets(text: bytes, patterns: list[regex.Pattern], buckets: int) -> tuple[np.ndarray, int]:
    """The bucket of each feature of a text, and its number of words."""
    plain = b" ".join(text.translate(_FOLDED).split())
    sizes, found = [], []
    for pattern in patterns:
        found += [crc32(match[0]) for match in pattern.finditer(plain, overlapped=True)]
        sizes.append(len(found))
    return np.array(found, np.int64) % buckets, sizes[0]


def count_features(docs: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts. Tasks count for themselves; only their totals are
    shuffled, and one number per bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, total = _patterns(max_words), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in utf8(batch.column("text")):
                total += np.bincount(feature_buckets(text, patterns, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's frequency in the target to that in the corpus, both
    smoothed by one more feature per bucket, rounded down."""
    s_all, t_all, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(doc_id: int, seed: int) -> int:
    """1000 times a Gumbel variate that depends on the id and the seed alone, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, max_words: int = MAX_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every whole text."""
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = _patterns(max_words)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                found, words = feature_buckets(text, patterns, len(gains))
                weight = int(gains[found].sum()) // len(found) if len(found) else 0
                rows.append((doc_id, words, len(found), weight, weight + _noise(doc_id, seed)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return id_and_text(docs).mapInArrow(score, ", ".join(f"{name} long" for name in names))


def with_ranks(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, ... for the ``percent`` of the long enough documents that score
    highest (ties to the smaller ``doc_id``), null for all others.

    Scores are whole numbers within a bounded range, so the table of their counts stays small
    and tells how many documents precede each score; within a score the noise leaves few rows.
    """
    fit = F.col("n_words") >= least_words
    counts = scored.where(fit).groupBy("score").agg(F.count("*").alias("n"))
    # These two windows see one row per different score, not the documents.
    before = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    starts = counts.select("score", before.alias("before"), drawn.alias("drawn")).where("before < drawn")
    place = F.col("before") + F.row_number().over(Window.partitionBy("score", "fit").orderBy("doc_id"))
    return (scored.withColumn("fit", fit).join(F.broadcast(starts), "score", "left")
            .withColumn("rank", F.when(F.col("fit") & (place <= F.col("drawn")), place).cast("long"))
            .select(*scored.columns, "rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, max_words: int = MAX_WORDS,
             buckets: int = BUCKETS, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Every document of ``docs`` with its features, weight, score and ``rank`` in the sample that
    resembles the texts of ``target``.

    Null and empty texts have no features, weight 0 and no rank. Rows that repeat a ``doc_id`` have
    equal noise and are ranked each. With an empty target, rare features gain; an empty corpus gives
    an empty result.
    """
    gains = bucket_gains(count_features(docs, max_words, buckets), count_features(target, max_words, buckets))
    return with_ranks(cut_lineage(score_documents(docs, gains, max_words, seed)), percent, least_words)


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tenth of the documents that reads most like the benchmark texts, drawn at random by weight."""
    docs, target = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
