"""Cost-balanced packing of documents into training sequences of a fixed token capacity.

A sequence's cost is estimated as linear in its tokens (the dense layers) plus quadratic in the
length of each piece (attention within the piece). Documents are taken in descending order of
length and each goes to the sequence of lowest cost that has room left; one that does not fit is
cut, and its rest goes to the next such sequence. Every task packs its own documents in windows
of bounded size, so nothing is shuffled. What fills no whole sequence is carried to the next
window, and the last tokens of a task go into sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import functools
import heapq
import os
from array import array
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.batches import RUN_BYTES, id_and_text
from cohortlens.llm.byte_pairs import send_file

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 2048
END_OF_DOCUMENT = 1
# Tokens held by a task before they are packed; words in each of the two generations that a worker process remembers.
WINDOW_TOKENS = 2 << 20
REMEMBERED = 250_000
# So many words are given to the tokenizer at a time.
ENCODED_AT_ONCE = 8192
# Words that end in a letter or digit. From the letter İ on, lower-casing a word may change how its parts combine.
_PLAIN = r"^[\x00-\x{12F}]*[0-9A-Za-zÀ-ÖØ-öø-į]$"


class Words(dict):
    """Token ids of words (little-endian unsigned 32-bit), for tokenizers that drop white
    space: then a text's ids are its words' ids, one after another.

    A full memory becomes the older of two generations. Words met again come over from there,
    so frequent words are given to the tokenizer once."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.older: dict[str, bytes] = {}

    def encoded(self, parts: list[str]) -> list[bytes]:
        """The ids of each part. Plain ones are encoded as one text, between bars, which are a word and an id of their own."""
        plain = [p for p in parts if p.isalnum()]
        found = {}
        if plain:
            ids = np.array(self.tokenizer.encode_batch_fast([" | ".join(["", *plain, ""])], add_special_tokens=False)[0].ids, "<u4")
            data, bars = ids.tobytes(), (4 * np.flatnonzero(ids == ids[0])).tolist()
            found = {p: data[start + 4:end] for p, start, end in zip(plain, bars, bars[1:])}
        others = [p for p in parts if p not in found]
        for part, encoding in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            found[part] = array("I", encoding.ids).tobytes()
        return [found[p] for p in parts]

    def learn(self, parts: list[str]) -> None:
        """Remember the ids of all ``parts``; only those not met for a while go to the tokenizer."""
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        missing = [p for p in parts if p not in self]
        self.update((p, self.older[p]) for p in missing if p in self.older)
        new = [p for p in missing if p not in self.older]
        for at in range(0, len(new), ENCODED_AT_ONCE):
            some = new[at:at + ENCODED_AT_ONCE]
            self.update(zip(some, self.encoded(some)))

    def ids(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of each text. Every different word is looked at once, and every different part of these is looked up once."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        parts = in_parts(words.dictionary).dictionary_encode()
        names = parts.dictionary.to_pylist()
        self.learn(names)
        found = [self[name] for name in names]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        part = parts.indices.to_numpy().reshape(2, -1).T[words.indices.to_numpy()].ravel()
        ids = np.frombuffer(b"".join(found), "<u4")[spans((np.cumsum(lengths) - lengths)[part], lengths[part])]
        ends = np.concatenate([[0], np.cumsum(lengths[part])])
        borders = ends[2 * split.offsets.to_numpy()].tolist()
        return [ids[start:end] for start, end in zip(borders, borders[1:])]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places in all spans, one span after another."""
    ends = np.cumsum(lengths)
    places = np.repeat(starts - ends + lengths, lengths)
    places += np.arange(len(places))
    return places


def in_parts(words: pa.StringArray) -> pa.StringArray:
    """What each word's ids can be put together from: first all beginnings, then all endings. A plain word is its lower-case form
    without the signs at its end, and these signs; any other one is whole, with an empty ending."""
    stems = pc.ascii_rtrim(words, punctuation)
    plain = pc.match_substring_regex(stems, _PLAIN)
    stems = pc.if_else(plain, stems, words)
    signs = pc.subtract(pc.binary_length(words), pc.binary_length(stems)).to_numpy().astype(np.int64)
    _, offsets, data = words.buffers()
    stops = np.frombuffer(offsets, np.int32)[words.offset + 1:words.offset + len(words) + 1]
    endings = np.frombuffer(data or b"", np.uint8)[spans(stops - signs, signs)]
    borders = np.concatenate([[0], np.cumsum(signs)]).astype(np.int32)
    return pa.concat_arrays([pc.if_else(plain, pc.utf8_lower(stems), stems),
                             pa.StringArray.from_buffers(len(words), pa.py_buffer(borders), pa.py_buffer(endings))])


@functools.lru_cache(maxsize=2)
def word_ids(name: str) -> Words:
    """The tokenizer of a file that Spark has sent to the workers."""
    return Words(SparkFiles.get(name))


def assign(lengths: list[int], rooms: list[int], width: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of ``lengths`` into sequences with ``rooms`` tokens of room, longest first,
    each into the one of lowest cost. Returns ``(piece, start, length, sequence, offset)``;
    what finds no room is left out. ``width`` is the model width at which attention over 6 *
    width tokens costs as much as the dense layers."""
    open_sequences = [(0.0, s) for s in range(len(rooms))]
    filled = [0] * len(rooms)
    placed = []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start = 0
        while start < lengths[piece] and open_sequences:
            cost, s = open_sequences[0]
            take = min(lengths[piece] - start, rooms[s] - filled[s])
            placed.append((piece, start, take, s, filled[s]))
            filled[s] += take
            start += take
            if filled[s] == rooms[s]:
                heapq.heappop(open_sequences)
            else:
                heapq.heapreplace(open_sequences, (cost + take + take * take / (6 * width), s))
    return placed


class Packer:
    """Packs one task's documents. ``waiting`` holds (doc_id, start, ids, doc_tokens)."""

    def __init__(self, capacity: int, width: int, first_sequence: int):
        self.capacity, self.width, self.sequence = capacity, width, first_sequence
        self.waiting: list[tuple[int, int, np.ndarray, int]] = []
        self.tokens = 0

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        """Whole sequences of a long document leave at once; its rest waits."""
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            yield doc_id, start, ids[start:start + self.capacity], len(ids), self.sequence, 0
            self.sequence += 1
        if whole < len(ids):
            self.waiting.append((doc_id, whole, ids[whole:], len(ids)))
            self.tokens += len(ids) - whole

    def pack(self, last: bool) -> Iterator[tuple]:
        """Fill as many whole sequences as the waiting tokens can; at the end, shorter ones
        take the rest."""
        rooms = [self.capacity] * (self.tokens // self.capacity)
        if last:
            rest = self.tokens % self.capacity
            rooms += [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        waiting, done = self.waiting, [0] * len(self.waiting)
        for i, start, length, s, offset in assign([len(w[2]) for w in waiting], rooms, self.width):
            doc_id, begin, ids, doc_tokens = waiting[i]
            yield doc_id, begin + start, ids[start:start + length], doc_tokens, self.sequence + s, offset
            done[i] = start + length
        self.sequence += len(rooms)
        self.waiting = [(d, b + n, ids[n:], t) for (d, b, ids, t), n in zip(waiting, done) if n < len(ids)]
        self.tokens = sum(len(w[2]) for w in self.waiting)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, width: int = 2048,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (its document's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (the piece's place there).

    Every id of every text is in exactly one piece, with ``end_id`` after each document. A null
    or empty text is a document of that one id. Repeated rows are packed each; an empty table
    gives no piece. A ``sequence_id`` is never shared by two tasks.
    """
    name = send_file(docs.sparkSession, tokenizer_path)
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def rows(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for piece in pieces:
            held.append((*piece[:2], piece[2].tobytes(), *piece[3:]))
            if len(held) == 1024:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        words = word_ids(name)
        packer = Packer(capacity, width, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], "<u4")
        for batch in batches:
            runs = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64) // RUN_BYTES
            starts = np.flatnonzero(np.diff(runs, prepend=-1)).tolist()
            texts = (ids for start, stop in zip(starts, [*starts[1:], batch.num_rows])
                     for ids in words.ids(batch.column("text").slice(start, stop - start)))
            for number, (doc_id, ids) in enumerate(zip(batch.column("doc_id").to_pylist(), texts), 1):
                yield from packer.add(doc_id, np.concatenate([ids, end]))
                if packer.tokens >= WINDOW_TOKENS and (number % 256 == 0 or number == batch.num_rows):
                    yield from packer.pack(last=False)
        yield from packer.pack(last=True)

    packed = id_and_text(docs).mapInArrow(
        lambda batches: rows(pieces(batches)),
        "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), "ids",
                         "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), os.path.join(folder, TOKENIZER_FILE))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
