"""Near-duplicates by SimHash: fingerprints that differ in few bits are linked.

A fingerprint is mapped to its segment counts: how many bits are set in each of 32 segments of
two bits. One differing bit changes one count by one, so the Manhattan distance of two such
points never exceeds the number of differing bits and bounds it from below. Close points are
found on a grid: the coordinates are dealt into slabs, and as each differing bit touches one
slab, two fingerprints within the limit agree on all coordinates of some set of slabs. Each
such set is a grid of its own, in which they share a cell. Inside a cell only points whose
counts sum to nearly the same are compared, and the bits decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.batches import id_and_text, utf8
from cohortlens.llm.components import connected_components
from cohortlens.session import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
# Slabs beyond the number of bits that may differ: so many slabs agree. More make smaller
# cells and more of them.
EXTRA_SLABS = 2
SEGMENTS = 32
# A cell of more fingerprints is compared in blocks of this size.
BLOCK = 50_000
_SMALL = 16


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text: a bit is set if it is set in over half of the
    hashes of all shingles. A text of fewer words is one shingle; one without words has
    fingerprint zero."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    last = ends[words - 1:].tolist() or [len(joined)]
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first, last)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, words) for t in utf8(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "bits"])

    return id_and_text(docs).mapInArrow(compute, "doc_id long, bits long")


def segment_counts(bits: np.ndarray) -> np.ndarray:
    """One row of ``SEGMENTS`` counts per fingerprint."""
    single = np.unpackbits(bits.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    return single.reshape(len(bits), SEGMENTS, -1).sum(axis=2, dtype=np.int64)


def grid_cells(bits: np.ndarray, max_bits: int) -> np.ndarray:
    """The cell of each fingerprint in every grid, one column per grid."""
    counts = segment_counts(bits)
    slabs = max_bits + EXTRA_SLABS
    owner = np.arange(SEGMENTS) * slabs // SEGMENTS
    base = 64 // SEGMENTS + 1
    cells = []
    for grid, chosen in enumerate(combinations(range(slabs), EXTRA_SLABS)):
        cell = np.full(len(bits), grid + 1, np.int64)
        for segment in np.flatnonzero(np.isin(owner, chosen)):
            cell = cell * base + counts[:, segment]
        cells.append(cell)
    return np.stack(cells, axis=1)


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= max_bits


def _cell_links(bits: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is connected in one cell, as few as do: a search that takes
    each fingerprint out once it is reached."""
    total = np.bitwise_count(bits).astype(np.int64)
    order = np.argsort(total, kind="stable")
    bits, total = bits[order], total[order]
    links = []
    while len(bits):
        reached, bits, total = [(bits[0], total[0])], bits[1:], total[1:]
        while reached and len(bits):
            one, weight = reached.pop()
            # The sums of the segment counts differ by no more than the bits do.
            low, high = np.searchsorted(total, [weight - max_bits, weight + max_bits + 1])
            near = low + np.flatnonzero(_close(bits[low:high], one, max_bits))
            if len(near):
                links += [(int(one), int(x)) for x in bits[near]]
                reached += list(zip(bits[near], total[near]))
                bits, total = np.delete(bits, near), np.delete(total, near)
    return links


def links_in_cells(cell: np.ndarray, bits: np.ndarray, max_bits: int) -> np.ndarray:
    """Links inside the cells of rows sorted by cell; small cells are compared side by side."""
    edges = np.flatnonzero(np.diff(cell)) + 1
    begins, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(cell)]])
    sizes = ends - begins
    found = [np.empty((0, 2), np.uint64)]
    small = np.repeat(sizes <= _SMALL, sizes)
    few, few_cells = bits[small], cell[small]
    for step in range(1, min(_SMALL, len(few))):
        linked = (few_cells[step:] == few_cells[:-step]) & _close(few[step:], few[:-step], max_bits)
        found.append(np.stack([few[step:][linked], few[:-step][linked]], axis=1))
    for i in np.flatnonzero(sizes > _SMALL):
        links = _cell_links(bits[begins[i]:ends[i]], max_bits)
        if links:
            found.append(np.array(links, np.uint64))
    return np.concatenate(found)


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) between the distinct fingerprints in ``bits``. Not every pair within
    ``max_bits`` is listed, but whatever such pairs connect is connected."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            cells = grid_cells(bits, max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells.ravel()), pa.array(np.repeat(bits, cells.shape[1]).view(np.int64))], ["cell", "bits"])

    placed = distinct.select("bits").mapInArrow(place, "cell long, bits long")
    crowded = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
                                         F.count("*").alias("n")).where("n > 1").drop("n")
    # Each fingerprint of a large cell meets every block, its own included.
    block = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    rows = (placed.join(crowded, "cell").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("cell", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "bits")
            .select(F.xxhash64("cell", "i", "j").alias("cell"), "bits"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_cell, held_bits = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            cell = np.concatenate([held_cell, batch.column("cell").to_numpy()])
            bits = np.concatenate([held_bits, batch.column("bits").to_numpy().view(np.uint64)])
            whole = np.searchsorted(cell, cell[-1]) if len(cell) else 0  # the last cell may go on
            yield as_batch(links_in_cells(cell[:whole], bits[:whole], max_bits))
            held_cell, held_bits = cell[whole:], bits[whole:]
        if len(held_cell):
            yield as_batch(links_in_cells(held_cell, held_bits, max_bits))

    def as_batch(links: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c).view(np.int64)) for c in links.T], ["a", "b"])

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` reached over links of at most ``max_bits`` differing bits.

    Equal fingerprints are linked before anything is compared, so copies cost one row. A null
    text is empty; texts without words share fingerprint zero. Repeated rows are answered
    each, and an empty table gives an empty result.
    """
    marked = cut_lineage(fingerprints(docs, words))
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(near_links(distinct, max_bits))
    placed = distinct.join(parts, distinct["bits"] == parts["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (marked.join(placed.join(smallest, "component").select("bits", "component_id"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near-duplicates."""
    kept = near_duplicates(docs, words, max_bits).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
