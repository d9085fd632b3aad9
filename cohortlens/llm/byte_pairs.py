"""Byte-level BPE with segment trees.

A text is split by the vocabulary's pattern, and each piece is merged on its own. The leaves of
a piece's tree are its byte positions; leaf i holds the rank of the pair made of the token that
begins at byte i and its right neighbour. The root names the leftmost pair of the smallest rank.
A merge changes only the pairs of the live neighbours, so it costs a few updates of logarithmic
depth, and a piece of n bytes costs O(n log n) however long it is. The trees of many pieces lie
in one array and take their merges together.
"""

from __future__ import annotations

import base64
import functools
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.batches import id_and_text

# How the rank files' vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
NO_PAIR = 1 << 62
# A worker process forgets the pieces it knows when they are more than this.
REMEMBERED = 500_000
# Pieces of so many bytes together are merged at once.
MERGED_BYTES = 1 << 17


class Pairs:
    """The merged token of every pair of neighbouring tokens, and the single bytes' tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        merged = {(ranks[t[:k]] << 32) + ranks[t[k:]]: i for t, i in ranks.items() for k in range(1, len(t))
                  if t[:k] in ranks and t[k:] in ranks}
        self.keys = np.array(sorted(merged), np.int64)
        self.values = np.array([merged[k] for k in self.keys.tolist()], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, which is its merged token; -1 where it has none."""
        wanted = (left << 32) + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.values[at], -1)


def merge(pieces: list[bytes], pairs: Pairs, size: int) -> list[list[int]]:
    """The ids of each piece. ``size`` is a power of two no smaller than the longest piece."""
    count = len(pieces)
    # Position ``size`` of a row stands for what follows the piece: token -1, in no pair.
    token = np.full((count, size + 1), -1, np.int64)
    lengths = np.fromiter(map(len, pieces), np.int64, count)
    token[:, :size][np.arange(size) < lengths[:, None]] = pairs.single[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.tile(np.minimum(np.arange(1, size + 2), size), (count, 1))
    before = np.tile(np.maximum(np.arange(-1, size), 0), (count, 1))
    tree = np.full((count, 2 * size), NO_PAIR, np.int64)
    rank = pairs.rank(token[:, :size], token[:, 1:])
    tree[:, size:] = np.where(rank < 0, NO_PAIR, rank * size + np.arange(size))
    level = size
    while level > 1:
        tree[:, level // 2:level] = tree[:, level:2 * level].reshape(count, -1, 2).min(axis=2)
        level //= 2
    rows = np.arange(count)
    while len(rows := rows[tree[rows, 1] != NO_PAIR]):
        merged, at = np.divmod(tree[rows, 1], size)
        gone = after[rows, at]
        following = after[rows, gone]
        token[rows, at], token[rows, gone] = merged, -1
        after[rows, at], before[rows, following] = following, at
        previous = before[rows, at]  # the first token is its own predecessor
        tree[rows, gone + size] = NO_PAIR
        for leaf in (at, previous):
            rank = pairs.rank(token[rows, leaf], token[rows, after[rows, leaf]])
            tree[rows, leaf + size] = np.where(rank < 0, NO_PAIR, rank * size + leaf)
        node = np.stack([gone, at, previous]) + size
        for _ in range(size.bit_length() - 1):
            node >>= 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
    kept = token >= 0
    ids, ends = token[kept].tolist(), np.cumsum(kept.sum(axis=1)).tolist()
    return [ids[start:end] for start, end in zip([0, *ends], ends)]


class Encoder(dict):
    """Ids of pieces, as comma-joined decimals, by piece."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.pairs = Pairs(ranks)
        self.tokens = {str(i): token for token, i in ranks.items()}
        self.split = regex.compile(SPLIT).findall

    def learn(self, pieces: Iterable[str]) -> None:
        """Merge pieces not yet known, those of like length together."""
        by_size: dict[int, list[str]] = defaultdict(list)
        for piece in pieces:
            data = piece.encode()
            if data in self.ranks:
                self[piece] = str(self.ranks[data])
            else:
                by_size[1 << (len(data) - 1).bit_length()].append(piece)
        for size, alike in by_size.items():
            step = max(1, MERGED_BYTES // size)
            for i in range(0, len(alike), step):
                part = alike[i:i + step]
                for piece, ids in zip(part, merge([p.encode() for p in part], self.pairs, size)):
                    self[piece] = ",".join(map(str, ids))

    def encode(self, texts: list[str]) -> list[str]:
        if len(self) > REMEMBERED:
            self.clear()
        pieces = [self.split(text) for text in texts]
        self.learn(set().union(*pieces) - self.keys())
        return [",".join(map(self.__getitem__, p)) for p in pieces]

    def decode(self, ids: str) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.split(","))) if ids else b""


@functools.lru_cache(maxsize=2)
def encoder(name: str) -> Encoder:
    """The encoder of a rank file that Spark has sent to the workers."""
    with open(SparkFiles.get(name), "rb") as lines:
        return Encoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def send_file(spark: SparkSession, path: str) -> str:
    """Have Spark copy a vocabulary file to every executor; returns its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (decimal ids joined by commas) and ``decoded`` (the bytes that the
    ids stand for) of every whole text. A null or empty text has no ids; repeated rows are
    encoded each."""
    name = send_file(docs.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(name)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = known.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.string()),
                     pa.array(map(known.decode, ids), pa.binary())], ["doc_id", "ids", "decoded"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids string, decoded binary")


def byte_pair_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of ids and digests of both."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = encode_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), os.path.join(folder, RANKS_FILE))
    commas = F.length("ids") - F.length(F.replace("ids", F.lit(","), F.lit("")))
    return coded.select(
        "doc_id", F.when(F.col("ids") == "", 0).otherwise(commas + 1).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
