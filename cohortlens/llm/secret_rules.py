"""Secret scan: all rules in one automaton, one byte pass over every whole text.

``find_secrets`` reports the spans, ``redact_secrets`` replaces them. A null text is an empty
text and has no spans; repeated rows are reported once each; an empty table gives an empty
result; columns other than those named are never looked at.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.automaton import BREAK, Automaton
from cohortlens.llm.batches import id_and_text, runs, utf8


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches are the leftmost longest ones that do not overlap; those of
    fewer than ``least`` characters are then dropped. With ``value_only`` the characters count
    from the first one at which the pattern is complete, which for a pattern that ends in a
    run of one class is the first character of that run."""

    kind: str
    pattern: str
    least: int = 1
    value_only: bool = False


RULES = (
    Rule("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]+",
         least=6, value_only=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]+", least=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40),
    Rule("private_key", r"-----BEGIN (RSA |EC |DSA |OPENSSH |PGP )?PRIVATE KEY( BLOCK)?-----"),
)


@functools.lru_cache(maxsize=4)
def compiled(rules: tuple[Rule, ...]) -> Automaton:
    """The rules' automaton, compiled once per process."""
    return Automaton([r.pattern for r in rules])


def scan(texts: list[bytes], rules: tuple[Rule, ...]) -> list[list[tuple[int, int, int]]]:
    """For each UTF-8 text its ``(start, end, rule)`` spans in code points, in that order."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    automaton = compiled(rules)
    for first, last in runs(texts):
        data = bytes([BREAK]).join(texts[first:last])
        matches = automaton.matches(data)
        if not matches:
            continue
        begins = np.cumsum([0, *(len(t) + 1 for t in texts[first:last - 1])])
        rule, start, complete, end = np.array(matches).T
        value = np.where([r.value_only for r in rules], 1, 0)[rule]
        long_enough = end - np.where(value, complete - 1, start) >= np.array([r.least for r in rules])[rule]
        owner = np.searchsorted(begins, start, side="right") - 1
        # Code points before each byte: all bytes but those that continue a character.
        points = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80, dtype=np.int32)
        points = np.concatenate([[0], points])
        for ok, doc, s, e, r in zip(long_enough, owner, points[start] - points[begins[owner]],
                                    points[end] - points[begins[owner]], rule):
            if ok:
                found[first + int(doc)].append((int(s), int(e), int(r)))
    for spans in found:
        spans.sort(key=lambda x: (x[0], x[2]))
    return found


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end) by start and then by the
    order of ``rules``; positions are code points, ends exclusive."""
    kinds = [r.kind for r in rules]

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scan(utf8(batch.column("text")), rules)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(
                [[{"kind": kinds[r], "start": s, "end": e} for s, e, r in x] for x in found], pa.list_(SPAN))],
                ["doc_id", "secrets"])

    return id_and_text(docs).mapInArrow(
        spans, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def redacted(text: str, spans: list[tuple[int, int, int]], kinds: list[str]) -> str:
    """``text`` with each stretch of touching spans replaced by the kind that begins it."""
    parts, at = [], 0
    for start, end, rule in spans:
        if start >= at:
            parts += [text[at:start], f"[{kinds[rule]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets. All rows and
    columns stay, and texts without a secret (null ones too) are unchanged."""
    kinds = [r.kind for r in rules]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            column = batch.column(at)
            found = scan(utf8(column), rules)
            if any(found):
                texts = [redacted(t, x, kinds) if x else t for t, x in zip(column.to_pylist(), found)]
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, column.type))
            yield batch

    return docs.mapInArrow(replace, docs.schema)


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds, a digest of their spans,
    and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
    basic = [r.kind for r in RULES[:3]]

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in basic],
                        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
