"""Small helpers shared by the operators that work on Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts are handed to the vectorised scanners in runs of about this many bytes.
RUN_BYTES = 4 << 20


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, so other columns can neither clash nor be read; a null
    text is the empty text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def utf8(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null is the empty text."""
    return [v or b"" for v in column.cast(pa.large_binary()).to_pylist()]


def runs(texts: list[bytes], limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges ``(start, end)`` of consecutive texts of about ``limit`` bytes together. A
    longer text is a range of its own and is never cut."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)
