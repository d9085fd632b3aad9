"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, these into longer phrases, and so on. Where a phrase begins is
decided by deterministic coin tossing: each symbol is labelled by the lowest bit in which its
name differs from its left neighbour's, again and again until few labels are left, and phrases
begin at labels smaller than both neighbours. That depends on a few symbols around the place
only, so equal substrings get the same phrases inside, wherever they stand. A phrase is named by
a hash of the names in it. The fingerprint holds the smallest hashes of the names from the
second level on; the share of equal places of two fingerprints estimates how much of their
phrases two texts have in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.batches import id_and_text

LEVELS = 4
FIRST_LEVEL = 2
PLACES = 64
# Labels of 64 bits are down to six values after so many rounds, for every text.
COIN_ROUNDS = 4
# Texts are parsed together up to so many characters, and sent to tasks in ranges of ids of
# about so many bytes.
RUN_CHARS = 1 << 20
RANGE_BYTES = 16 << 20
DRAWN_PER_RANGE = 16

_FACTORS = (np.random.default_rng(7).integers(0, 1 << 32, PLACES, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def _phrases(names: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level up: the phrases' names, and where each text's phrases begin. ``begins`` holds
    the first symbol of each text; no text is empty."""
    start = np.zeros(len(names), bool)
    start[begins] = True
    # A run of one symbol becomes one symbol, so that neighbours differ.
    fresh = np.append(True, names[1:] != names[:-1]) | start
    at = np.flatnonzero(fresh)
    length = np.diff(at, append=len(names)).astype(np.uint64)
    names, start = np.where(length > 1, _mixed(names[at] + length), names[at]), start[at]
    labels = names
    for _ in range(COIN_ROUNDS):
        left = np.concatenate([~labels[:1], labels[:-1]])
        differ = np.where(start, np.uint64(1), labels ^ left)
        low = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        labels = np.uint64(2) * low + (labels >> low & np.uint64(1))
    lower_left = np.append(True, labels[1:] < labels[:-1])
    lower_right = np.append(labels[:-1] < labels[1:], True) | np.append(start[1:], True)
    heads = np.flatnonzero(start | lower_left & lower_right)
    place = np.arange(len(names)) - np.repeat(heads, np.diff(heads, append=len(names)))
    joined = np.add.reduceat(_mixed(names + place.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)), heads)
    return _mixed(joined), np.flatnonzero(start[heads])


def sketches(texts: list[str]) -> np.ndarray:
    """One row of ``PLACES`` 16-bit values per text; a text without characters has all zeros."""
    out = np.zeros((len(texts), PLACES), np.uint16)
    filled = [i for i, t in enumerate(texts) if t]
    if not filled:
        return out
    names = np.frombuffer("".join(texts[i] for i in filled).encode("utf-32-le"), np.uint32).astype(np.uint64)
    begins = np.cumsum([0, *(len(texts[i]) for i in filled[:-1])])
    names = _mixed(names + np.uint64(1))
    least = np.full((len(filled), PLACES), 0xFFFFFFFF, np.uint32)
    for level in range(1, LEVELS + 1):
        names, begins = _phrases(names, begins)
        if level >= FIRST_LEVEL:
            short = (names >> np.uint64(32)).astype(np.uint32)
            for place, factor in enumerate(_FACTORS):
                spread = short * factor
                spread ^= spread >> np.uint32(15)
                spread *= np.uint32(0x2C1B3C6D)
                np.minimum(least[:, place], np.minimum.reduceat(spread, begins), out=least[:, place])
    # Smallest values are small; their low bits tell them apart.
    out[filled] = (least & np.uint32(0xFFFF)).astype(np.uint16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal places, row by row: 0 to 1."""
    return (a == b).mean(axis=1)


def hexadecimal(sketch: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in sketch]


def _in_runs(texts: list[str]) -> np.ndarray:
    """``sketches`` of any number of texts, in runs of bounded size."""
    parts, held, size = [np.zeros((0, PLACES), np.uint16)], [], 0
    for text in texts:
        if held and size + len(text) > RUN_CHARS:
            parts.append(sketches(held))
            held, size = [], 0
        held.append(text)
        size += len(text)
    return np.concatenate([*parts, sketches(held)])


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every whole text. Equal texts have equal fingerprints;
    a null text is empty, repeated rows are answered each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(hexadecimal(_in_runs(batch.column("text").to_pylist())), pa.string())],
                ["doc_id", "fingerprint"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, fingerprint string")


def with_next_document(docs: DataFrame) -> DataFrame:
    """Rows ``id_range``, ``guest``, ``doc_id``, ``text``, each range in one task and in order:
    the documents of a range of ids by ascending id, then, as a guest, the document that
    follows them. The first document follows the last.

    The ranges begin at existing ids. Some ids for each range are drawn by a hash, and every so
    many of them begin one, which makes the ranges about even.
    """
    docs = id_and_text(docs)
    total = docs.agg(F.count("*").alias("n"), F.min("doc_id").alias("least"), F.sum(F.octet_length("text")).alias("size")).first()
    ranges = max(1, math.ceil((total["size"] or 0) / RANGE_BYTES))
    rare = max(1, total["n"] // (ranges * DRAWN_PER_RANGE))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rare)) == 0).select("doc_id").distinct() if ranges > 1 else None
    ids = sorted(r["doc_id"] for r in drawn.collect()) if drawn is not None else []
    begins = np.array(sorted({total["least"] or 0, *ids[DRAWN_PER_RANGE::DRAWN_PER_RANGE]}), np.int64)

    @F.pandas_udf("array<int>")
    def places(ids):
        own = np.searchsorted(begins, ids.to_numpy(), side="right") - 1
        first = begins[own] == ids.to_numpy()
        return ids.__class__([[o, (o - 1) % len(begins)] if f else [o] for o, f in zip(own.tolist(), first.tolist())])

    return (docs.select("doc_id", "text", F.posexplode(places("doc_id")).alias("guest", "id_range"))
            .repartitionById(len(begins), "id_range").sortWithinPartitions("id_range", "guest", "doc_id", F.xxhash64("text")))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def fingerprint_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How alike the fingerprint of each document is to that of an edited copy, and to that of
    the next document."""
    ordered = with_next_document(spark.read.parquet(f"{base_dir}/documents.parquet"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, str]] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("id_range", "guest", "doc_id", "text"))):
                held.append(row)
                size += len(row[3])
                if size > RUN_CHARS and len(held) > 1:
                    yield answer(held)
                    held, size = held[-1:], len(row[3])
        yield answer(held)

    def answer(rows: list[tuple[int, int, int, str]]) -> pa.RecordBatch:
        """For all rows but the last and the guests, which only follow others."""
        texts = [r[3] for r in rows]
        asked = [i for i in range(len(rows) - 1) if not rows[i][1]]
        own = sketches(texts)
        changed = [edited(texts[i], texts[i + 1]) for i in asked]
        other = sketches(changed)
        at = np.array(asked, np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[i][2] for i in asked], pa.int64()), pa.array([len(texts[i]) for i in asked], pa.int64()),
             pa.array(changed, pa.string()), pa.array(hexadecimal(own[at]), pa.string()),
             pa.array(hexadecimal(other), pa.string()), pa.array(likeness(own[at], other)),
             pa.array(likeness(own[at], own[at + 1]) if asked else np.empty(0))],
            ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    found = ordered.mapInArrow(compare, "doc_id long, n_chars long, edited string, fingerprint string, "
                                        "edited_fingerprint string, near_edited double, near_next double")
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")
