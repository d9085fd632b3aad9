"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1. For each bit of the codewords a binary classifier
over hashed byte n-grams tells the languages with +1 from those with -1. A text gets one margin
per bit; the language whose codeword loses least against these margins is chosen, so a few wrong
bits are outvoted. Texts whose two best codewords lie close together are flagged as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.batches import id_and_text, runs

UNDETERMINED = "und"
GRAM = 4
BUCKETS = 1 << 16
# About so many documents of each language are learned from.
SAMPLE_PER_LANGUAGE = 2000
MAX_LANGUAGES = 500
# The n-grams of a sample are counted in so many tasks, whose counts the driver adds up.
COUNT_TASKS = 4
# Mean evidence of this part of a unit or more makes a bit certain.
SHARPEN = 4.0
# A text is ambiguous if its language has less than this share of the likelihood.
AMBIGUOUS_BELOW = 0.6
PART_ROWS = 1024
_RUN_BYTES = 1 << 20


def codebook(n: int, seed: int = 42) -> np.ndarray:
    """``n`` codewords of +1 and -1, one row each. Up to six languages get every way to split
    them in two; more get random splits, the set with the widest least distance of 50."""
    if n < 2:
        return np.ones((n, 0), np.int8)
    if n <= 6:
        splits = np.arange(1, 1 << (n - 1))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1).astype(np.int8)
    rng = np.random.default_rng(seed)
    bits = 8 * math.ceil(math.log2(n))

    def least_distance(book):
        return ((bits - book.astype(np.int32) @ book.T) // 2 + bits * np.eye(n, dtype=np.int32)).min()

    return max((rng.choice(np.array([-1, 1], np.int8), (n, bits)) for _ in range(50)), key=least_distance)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the joined texts, and where each text's n-grams begin. A text is
    put between blanks, so that words at its ends look like all others."""
    data = np.frombuffer(b"".join(b" " * (GRAM - 1) + t + b" " * (GRAM - 1) for t in texts), np.uint8)
    begins = np.cumsum([0, *(len(t) + 2 * (GRAM - 1) for t in texts)])[:-1]
    hashed = np.zeros(len(data) - GRAM + 1, np.uint32)
    for k in range(GRAM):
        hashed *= np.uint32(257)
        hashed += data[k:len(data) - GRAM + 1 + k]
    hashed *= np.uint32(2654435761)
    return hashed >> np.uint32(32 - BUCKETS.bit_length() + 1), begins


def _folded(column: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Lower-cased texts, and whether each has a letter."""
    texts = [(v or "").lower() for v in column.to_pylist()]
    return [t.encode() for t in texts], np.array([any(map(str.isalpha, t)) for t in texts], bool)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray  # one row of n-gram weights per bit

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """One margin per text and bit: the mean evidence of its n-grams, sharpened."""
        out = np.zeros((len(texts), len(self.weights)))
        for first, last in runs(texts, _RUN_BYTES):
            grams, begins = _grams(texts[first:last])
            lengths = np.diff([*begins, len(grams)])
            for bit, weight in enumerate(self.weights):
                out[first:last, bit] = np.add.reduceat(weight[grams], begins, dtype=np.float64) / lengths * SHARPEN
        return out

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the nearest codeword for each row of margins and its share of the
        likelihood, 1 / number of languages (undecided) to 1 (certain). Wrong bits cost their
        logistic loss, so uncertain bits count little."""
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None, :, :]).sum(axis=2)
        best = loss.argmin(axis=1)
        share = 1 / np.exp(loss.min(axis=1, keepdims=True) - loss).sum(axis=1)
        return best, share


def learn_languages(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the bit classifiers on ``doc_id``, ``text`` and ``lang``.

    Only a bounded sample is read into the counts: about ``sample_per_language`` documents of
    each language, chosen by a hash of ``doc_id``. Rows without a language are left out. With
    no labelled row, or no column ``lang``, the model knows no language and finds every text undetermined.
    """
    if "lang" not in labelled.columns:
        return LanguageModel((), codebook(0), np.zeros((0, BUCKETS), np.float32))
    labelled = labelled.where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(sizes))
    codes = codebook(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((0, BUCKETS), np.float32))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_per_language / sizes[k]))])
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = (labelled.where(draw < share[F.col("lang")]).select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
              .repartition(COUNT_TASKS, "doc_id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {k: np.zeros(BUCKETS, np.int64) for k in languages}
        for batch in batches:
            texts, _ = _folded(batch.column("text"))
            for lang, text in zip(batch.column("lang").to_pylist(), texts):
                counts[lang] += np.bincount(_grams([text])[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(counts), pa.array([c.tobytes() for c in counts.values()])],
                                         ["lang", "counts"])

    total = {k: np.full(BUCKETS, 0.5) for k in languages}
    for row in sample.mapInArrow(count, "lang string, counts binary").toLocalIterator():
        total[row["lang"]] += np.frombuffer(row["counts"], np.int64)
    chance = np.array([total[k] / total[k].sum() for k in languages])
    weights = [np.log(chance[code > 0].mean(axis=0) / chance[code < 0].mean(axis=0)) for code in codes.T]
    return LanguageModel(languages, codes, np.array(weights, np.float32))


def _predict(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The language and score of each text of a column."""
    texts, lettered = _folded(column)
    found = np.full(len(texts), UNDETERMINED, object)
    score = np.zeros(len(texts))
    if model.languages and len(texts):
        best, share = model.decode(model.margins(texts))
        found[lettered] = np.array(model.languages, object)[best[lettered]]
        score[lettered] = share[lettered]
    return found, score


def identify_languages(docs: DataFrame, model: LanguageModel, ambiguous_below: float = AMBIGUOUS_BELOW) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every whole text.

    A null text or one without a letter is ``und`` with score 0. Ties go to the language that
    sorts first. Repeated rows are each answered; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, score = _predict(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(score),
                 pa.array((found != UNDETERMINED) & (score < ambiguous_below), pa.bool_())],
                ["doc_id", "lang_pred", "score", "ambiguous"])

    return id_and_text(docs).mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")


def keep_identified(docs: DataFrame, model: LanguageModel, ambiguous_below: float = AMBIGUOUS_BELOW) -> DataFrame:
    """``docs`` without the rows whose text has no letter, or is ambiguous and has no ``lang`` of its own. A missing
    ``lang`` is filled with the predicted one; all else stays as it is.

    A model that knows no language can't judge, so all rows stay. Repeated rows are judged each, and a table
    without the column ``lang`` gets none."""
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small parts, as whole rows are held beside their folded texts.
        for batch in (whole.slice(at, PART_ROWS) for whole in batches for at in range(0, whole.num_rows, PART_ROWS)):
            found, score = _predict(shared.value, batch.column("text"))
            at, sure = batch.schema.get_field_index("lang"), score >= ambiguous_below
            if at >= 0:
                known = batch.column(at)
                sure |= known.is_valid().to_numpy(zero_copy_only=False)
                lang = pa.array([k or f for k, f in zip(known.to_pylist(), found)], known.type)
                batch = batch.set_column(at, batch.schema.field(at), lang)
            yield batch.filter(pa.array((found != UNDETERMINED) & sure, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out():
    """True for about a fifth of the documents, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def language_identification(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents not held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out()))
    return (identify_languages(docs, model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"))
