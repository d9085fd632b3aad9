"""Quality scores: kernel ridge regression on document statistics, calibrated to probabilities.

Each text is described by a few statistics of its characters, words and lines. Random Fourier
features make a linear model of them act like one with a Gaussian kernel. Tasks sum their part of
the normal equations, which the driver adds up and solves; isotonic regression on other labelled
documents turns the model's output into the chance that a text is good.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.batches import id_and_text, utf8
from cohortlens.session import cut_lineage

# About so many labelled documents are learned from.
SAMPLE = 20_000
FEATURES = 300
# Width of the kernel, in standard deviations of the statistics.
WIDTH = 4.0
RIDGE = 1e-3
# Every so many-th labelled document calibrates instead of fitting.
CALIBRATE = 4
# The sample is described in so many tasks, whose sums the driver adds up.
SUM_TASKS = 4


def _class_of(byte: int) -> int:
    c = chr(byte)
    groups = [c.islower() and byte < 128, c.isupper() and byte < 128, c.isdigit() and byte < 128, c == " ", c in ".,;:'\"-()?",
              c == "!", byte > 127, c == "\n"]
    return groups.index(True) if True in groups else len(groups)


_CLASSES = bytes(_class_of(b) for b in range(256))
_N_CLASSES = 9


def statistics(text: bytes) -> list[float]:
    """Shares of kinds of characters, and how long, how varied and how repetitive words and lines are."""
    n = len(text)
    kinds = np.bincount(np.frombuffer(text.translate(_CLASSES), np.uint8), minlength=_N_CLASSES) / max(n, 1)
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    w, k = max(len(words), 1), max(len(lines), 1)
    seen = Counter(words)
    twice = sum(map(bytes.__eq__, words, words[1:]))
    plain = sum(map(bytes.isalpha, words))
    return [np.log1p(n), *np.sqrt(kinds), np.log1p(n / w), len(seen) / w ** 0.8, max(seen.values(), default=0) / w, twice / w,
            plain / w, len(set(lines)) / k, np.log1p(w / k)]


def describe(docs: DataFrame, extra: str = "") -> DataFrame:
    """``doc_id``, the columns named in ``extra`` (a schema) and the text's ``statistics``."""
    names = [part.split()[0] for part in extra.split(",") if part]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([statistics(t) for t in utf8(batch.column("text"))], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", *names)), found], ["doc_id", *names, "statistics"])

    return docs.select("doc_id", "text", *names).mapInArrow(
        measure, ", ".join(["doc_id long", *([extra] if extra else []), "statistics array<double>"]))


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    outputs: tuple[float, ...] = (0.0,)  # of the model, ascending
    chances: tuple[float, ...] = (0.5,)  # that a text with such an output is good

    def expand(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        angles = (rows - self.mean) / self.scale @ self.directions + self.phases
        return np.column_stack([np.cos(angles) * np.sqrt(2 / len(self.phases)), np.ones(len(rows))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.expand(rows) @ self.weights, self.outputs, self.chances)


def isotonic(outputs: np.ndarray, labels: np.ndarray) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """The non-decreasing curve nearest to the labels, as points to interpolate between: neighbours
    that would fall are pooled, and each pool stands at its mean output. One made-up label of each
    kind at the far ends keeps the curve rising throughout."""
    order = np.argsort(outputs, kind="stable")
    spread = 1 + np.ptp(outputs)
    pools: list[list[float]] = []  # sum of outputs, sum of labels, size
    for x, y in [(outputs.min() - spread, 0.0), *zip(outputs[order].tolist(), labels[order].tolist()), (outputs.max() + spread, 1.0)]:
        pools.append([x, y, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return tuple(x / n for x, _, n in pools), tuple(y / n for _, y, n in pools)


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, features: int = FEATURES, width: float = WIDTH,
                  ridge: float = RIDGE, seed: int = 42) -> QualityModel:
    """Fit the scores on ``docs`` and the ``quality`` (1 good, 0 bad) that ``labels`` gives for some ``doc_id``.

    Only a bounded sample of about ``sample`` labelled documents is read, chosen by a hash of
    ``doc_id``; rows without a quality are left out. With no labelled document, or with one
    kind of label only, all texts get about one and the same score.
    """
    labels = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("quality"))
    share = min(1.0, sample / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # The drawn labels are bounded by ``sample``, so they can be sent to every executor.
    rows = cut_lineage(describe(id_and_text(docs).join(F.broadcast(drawn), "doc_id").repartition(SUM_TASKS, "doc_id"), "quality double"))
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(CALIBRATE)) == 0
    size = len(statistics(b""))
    spread = rows.agg(*[f(F.get("statistics", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(np.array([v or 0.0 for v in spread[:size]]), np.array([max(v or 0.0, 1e-3) for v in spread[size:]]),
                         rng.normal(size=(size, features)) / width, rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            z = model.expand(np.array(batch.column("statistics").to_pylist()).reshape(-1, size))
            total += z.T @ np.column_stack([z, batch.column("quality").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    total = np.zeros((features + 1, features + 2))
    for row in rows.where(~calibrates).mapInArrow(sums, "sums binary").toLocalIterator():
        total += np.frombuffer(row["sums"]).reshape(total.shape)
    penalty = np.diag([ridge * max(total[-1, -2], 1.0)] * features + [1e-9])
    model = replace(model, weights=np.linalg.solve(total[:, :-1] + penalty, total[:, -1]))
    apart = rows.where(calibrates).select("statistics", "quality").collect()
    if not apart:
        return model
    found = model.expand(np.array([r["statistics"] for r in apart])) @ model.weights
    outputs, chances = isotonic(found, np.array([r["quality"] for r in apart]))
    return replace(model, outputs=outputs, chances=chances)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, the higher the better) of every whole text.

    A null text is scored as an empty one. Repeated rows are each scored; an empty table gives an
    empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = shared.value.score(np.array([statistics(t) for t in utf8(batch.column("text"))]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(score, "doc_id long, score double")


def held_out():
    """True for about a third of the documents, whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled documents not held out."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "labels"))
    return score_quality(docs, learn_quality(docs, labels.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
