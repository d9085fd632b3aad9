"""Repeated passages: words inside word windows that also occur in an earlier document.

Every run of ``k`` consecutive words is an edge of the corpus's de Bruijn graph, from its first
to its last k - 1 words. As in compacting assemblers, edges are partitioned by their minimiser,
the smallest hash among the shorter word runs they contain: equal edges have equal minimisers,
and neighbouring edges mostly share one, so a path of neighbouring edges travels as one row.
Where rows with the same minimiser meet, the edges of several documents and the first source
of each are found. Edges whose sources lie side by side in the same source document form a nonbranching
path and are compacted, first within their row and then along the document, into one span, known by its
own and its source's coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.batches import id_and_text, runs, utf8

WINDOW_WORDS = 13
# Shorter minimisers make longer paths, so fewer rows, but more chance meetings.
MINIMISER_WORDS = 4
_WORD = (1 << 32) - 1
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _rolled(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    out = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        out *= _STEP
        out += words[k:len(words) - length + 1 + k]
    return _mixed(out)


def _tags(texts: list[bytes]) -> np.ndarray:
    """What tells apart texts with one ``doc_id``: 15 bits above the 32 of a word's place."""
    return np.array([(xxhash.xxh3_64_intdigest(t) & 0x7FFF) << 32 for t in texts], np.int64)


def edge_paths(texts: list[bytes], k: int, m: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The windows of ``k`` words of all texts, cut into paths that share a minimiser of ``m``
    words: for each path its text, first word, minimiser and end in the list of all windows'
    hashes, which comes last."""
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split])
    total = int(sizes.sum())
    if total < k:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    digest = xxhash.xxh3_64_intdigest
    words = np.fromiter((digest(w) for part in split for w in part), np.uint64, total)
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)[:total - k + 1]
    place = np.arange(total - k + 1)
    inside = place + k <= (begins + sizes)[owner]
    edges = _rolled(words, k)[inside]
    short = _rolled(words, m)
    least = short[:total - k + 1].copy()
    for shift in range(1, k - m + 1):
        np.minimum(least, short[shift:shift + total - k + 1], out=least)
    owner, place, least = owner[inside], place[inside], least[inside]
    if not len(edges):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    ends = np.append(np.flatnonzero((np.diff(least) != 0) | (np.diff(owner) != 0)) + 1, len(edges))
    first = np.concatenate([[0], ends[:-1]])
    return owner[first], place[first] - begins[owner[first]], least[first].view(np.int64), ends, edges


def _placed_spans(docs: DataFrame, k: int, m: int) -> DataFrame:
    """:func:`repeated_spans` with ``start`` and ``end`` as places: a text's tag and a word's number."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = utf8(batch.column("text")), batch.column("doc_id").to_numpy()
            for first, last in runs(texts):
                owner, start, minimiser, ends, edges = edge_paths(texts[first:last], k, m)
                offsets = pa.py_buffer(np.concatenate([[0], 8 * ends]).astype(np.int32))
                packed = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(edges.astype("<u8"))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(minimiser), pa.array(ids[first:last][owner]), pa.array(_tags(texts[first:last])[owner] + start), packed],
                    ["minimiser", "doc_id", "start", "edges"])

    each = F.transform(F.sequence(F.lit(1), F.octet_length("edges"), F.lit(8)), lambda i: F.substring("edges", i, F.lit(8)))
    paths = id_and_text(docs).mapInArrow(cut, "minimiser long, doc_id long, start long, edges binary")
    alike = Window.partitionBy("minimiser")
    shared = (paths.withColumns({"low": F.min("doc_id").over(alike), "high": F.max("doc_id").over(alike)})
              .where("low < high").select("minimiser", "doc_id", "start", F.posexplode(each).alias("step", "edge"))
              .select("minimiser", "edge", "doc_id", "start", (F.col("start") + F.col("step")).alias("at")))
    same = Window.partitionBy("minimiser", "edge").orderBy("doc_id", "at")
    # Neighbouring edges with neighbouring sources have one distance. Those of a row are compacted before they travel on.
    pieces = (shared.withColumns({"source_id": F.first("doc_id").over(same), "source_at": F.first("at").over(same)})
              .where("source_id < doc_id")
              .withColumn("distance", (F.col("at").bitwiseAND(_WORD) - F.col("source_at").bitwiseAND(_WORD)).cast("int"))
              .groupBy("minimiser", "doc_id", "start", "source_id", "distance").agg(F.min("at").alias("first"), F.max("at").alias("last"))
              .select("doc_id", "first", (F.col("last") - F.col("first")).cast("int").alias("more"), "source_id", "distance"))
    along = Window.partitionBy("doc_id", "source_id", "distance").orderBy("first")
    last = F.col("first") + F.col("more")
    joined = F.col("first") <= F.max(last).over(along.rowsBetween(Window.unboundedPreceding, -1)) + 1
    return (pieces.repartition("doc_id").withColumn("path", F.sum(F.when(joined, 0).otherwise(1)).over(along))
            .groupBy("doc_id", "source_id", "distance", "path").agg(F.min("first").alias("start"), (F.max(last) + k).alias("end"))
            .select("doc_id", "start", "end", "source_id", (F.col("start").bitwiseAND(_WORD) - F.col("distance")).cast("int").alias("source_start")))


def repeated_spans(docs: DataFrame, k: int = WINDOW_WORDS, m: int = MINIMISER_WORDS) -> DataFrame:
    """Stretches of ``k`` or more words that an earlier document also has: ``doc_id``,
    ``start``, ``end`` (in words, exclusive), ``source_id`` and ``source_start``.

    The source of a window is its first place in the document with the smallest ``doc_id``.
    Spans of one document may overlap or touch, where their sources differ.
    """
    return _placed_spans(docs, k, m).withColumns({c: F.col(c).bitwiseAND(_WORD).cast("int") for c in ("start", "end")})


def without_repeats(docs: DataFrame, k: int = WINDOW_WORDS, m: int = MINIMISER_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that stay joined by one blank.

    A word goes if a window of ``k`` words around it also occurs in a document with a smaller
    ``doc_id``. Texts with fewer words stay whole and a null text has no words. Rows that
    repeat a ``doc_id`` do not count against each other, and each loses its own repeated words only.
    """
    spans = _placed_spans(docs, k, m).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=6).compress
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([squeeze(t) for t in utf8(batch.column("text"))], pa.binary())],
                                             ["doc_id", "packed"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            counts, removed, texts = [], [], []
            for packed, gone in zip(batch.column("packed").to_pylist(), batch.column("spans").to_pylist()):
                text = unpack(packed)
                words = text.split()
                counts.append(len(words))
                if gone:
                    stays, tag = np.ones(len(words), bool), int(_tags([text])[0])
                    for span in gone:
                        if span["start"] >> 32 == tag >> 32:
                            stays[span["start"] - tag:span["end"] - tag] = False
                    words = [words[i] for i in np.flatnonzero(stays)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()),
                                              pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "text"])

    # The texts travel compressed to where their spans are.
    return (id_and_text(docs).mapInArrow(pack, "doc_id long, packed binary").join(spans, "doc_id", "left")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what is left."""
    left = without_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
