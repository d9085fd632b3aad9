"""Recurring lines found with a log-template tree, on DataFrame functions only.

Words stand between blanks, and those with a digit are variable fields from the start. The tree has a fixed depth: a line goes
down by its number of words and then by its leading words, so lines that may share a template
meet in one leaf. There a word that few documents have at its place is a variable field too, and
lines that are equal but for their variable fields have one template. Where such a template is
found in too few documents, a word that is common in the leaf may still vary: the line takes the
template with one more variable field that most documents have. A template found in many
documents is boilerplate: it stays in the first document that has it and is dropped from all
others. Lines that are mostly variable, such as rows of figures, are compared as they stand, so
only exact repeats of them recur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage, job_dir

VARIABLE = "<*>"
LEADING_WORDS = 3
# A template is dropped from so many documents on.
MIN_DOCUMENTS = 10
# At least this part of a template's words is constant; words with a digit count as such.
AGREEMENT = 0.8
# So many words at least are constant where any varies freely, since short sentences are often alike.
LEAST_CONSTANT = 6


def _masked(line: Column) -> Column:
    """A line with each word that has a digit made variable. Few lines have one, and finding that out is cheap."""
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"[^\s0-9]*+[0-9]\S*", VARIABLE)).otherwise(line)


def _placed_lines(docs: DataFrame, leading_words: int, min_documents: int) -> DataFrame:
    """The lines of all leaves that have at least ``min_documents`` lines: ``doc_id`` and ``copy``, the line's place ``at``,
    the hash ``line`` of the masked line, its ``leaf`` in the tree and its ``masked`` text. Lines that
    are mostly variable stay unmasked and have a leaf each. Written once, as all later steps read from it."""
    def times(part: str) -> Column:
        return (F.octet_length("masked") - F.octet_length(F.replace("masked", F.lit(part), F.lit("")))) / len(part)

    size, fields = (times(" ") + 1).cast("int"), times(VARIABLE)
    figures = 2 * fields > size
    lines = (docs.select("doc_id", "copy", F.posexplode(F.split("text", "\n")).alias("at", "text"))
             .select("doc_id", "copy", "at", F.trim("text").alias("text")).where("text <> ''")
             .withColumn("masked", _masked(F.col("text")))
             .select("doc_id", "copy", "at", F.when(figures, F.col("text")).otherwise(F.col("masked")).alias("masked"),
                     F.when(figures, F.xxhash64("text"))
                     .otherwise(F.xxhash64(size, F.substring_index("masked", " ", leading_words))).alias("leaf")))
    leaves = cut_lineage(lines.groupBy("leaf").count().where(F.col("count") >= min_documents).select("leaf"))
    folder = job_dir(docs.sparkSession, "lines")
    (lines.join(leaves, "leaf", "left_semi").select("doc_id", "copy", "at", F.xxhash64("masked").alias("line"), "leaf", "masked")
     .write.parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def _templates(lines: DataFrame, min_documents: int, agreement: float, leading_words: int) -> DataFrame:
    """Every different line that can have a template: ``line``, ``template``, whether any of its words varies ``free``ly, and in ``common`` the
    constant words that may vary besides. A template's hash combines those of its leaf and of its
    constant words at their places, so a word is made variable by taking its hash out again."""
    words = F.split("masked", " ")
    placed = F.transform(F.slice(words, leading_words + 1, F.greatest(F.size(words), F.lit(1))),
                         lambda word, at: F.xxhash64("leaf", at, word))
    least = F.greatest(agreement * F.col("size"), F.lit(float(LEAST_CONSTANT)))
    common = (lines.select("doc_id", F.explode(placed).alias("word")).distinct()
              .groupBy("word").count().where(F.col("count") >= min_documents).select("word", F.col("word").alias("constant")))
    return (lines.dropDuplicates(["line"]).select("line", "leaf", F.size(words).alias("size"), F.explode_outer(placed).alias("word"))
            .join(common, "word", "left").groupBy("line", "leaf", "size")
            .agg(F.coalesce(F.bit_xor("constant"), F.lit(0)).alias("constants"), F.collect_list("constant").alias("common"),
                 (F.count("word") - F.count("constant")).alias("varying"))
            .where((F.col("varying") == 0) | (F.col("size") - F.col("varying") >= least))
            .select("line", F.col("leaf").bitwiseXOR(F.col("constants")).alias("template"), (F.col("varying") > 0).alias("free"),
                    F.when(F.col("size") - F.col("varying") - 1 >= least, F.col("common"))
                    .otherwise(F.array().cast("array<long>")).alias("common")))


def recurring_lines(lines: DataFrame, min_documents: int = MIN_DOCUMENTS, agreement: float = AGREEMENT,
                    leading_words: int = LEADING_WORDS) -> DataFrame:
    """``line`` and ``first_id`` (the document that keeps it) of every line whose template
    occurs in at least ``min_documents`` documents, however large the corpus is. A document
    counts once, however many lines of the template it has."""
    places = lines.select("line", "doc_id").distinct()
    templates = cut_lineage(_templates(lines, min_documents, agreement, leading_words))

    def frequent(choices: DataFrame) -> DataFrame:
        return (places.join(choices, "line").select("template", "free", "doc_id").distinct()
                .groupBy("template", "free").agg(F.count("*").alias("documents"))
                .where(F.col("documents") >= min_documents).drop("free"))

    found = cut_lineage(frequent(templates.select("line", "template", "free")).select("template", F.lit(True).alias("found")))
    own = F.array(F.struct("template", "free"))
    wider = F.transform("common", lambda word: F.struct(F.col("template").bitwiseXOR(word).alias("template"), F.lit(True).alias("free")))
    choices = cut_lineage(templates.join(found, "template", "left").select(
        "line", F.inline(F.when(F.col("found"), own).otherwise(F.concat(own, wider)))))
    chosen = cut_lineage(choices.join(frequent(choices), "template").groupBy("line")
                         .agg(F.max(F.struct("documents", "template")).alias("best")).select("line", "best.template"))
    first = places.join(chosen, "line").groupBy("template").agg(F.min("doc_id").alias("first_id"))
    return chosen.join(first, "template").select("line", "first_id")


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, leading_words: int = LEADING_WORDS,
                         agreement: float = AGREEMENT) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped``, ``text`` without recurring lines, and ``row``, the
    other columns of ``docs`` as they were.

    All rows stay; a text of which every line recurs becomes empty. A null text is empty.
    Rows that repeat a ``doc_id`` count as one document and all keep the lines that the first
    document keeps; each loses its own lines only. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("copy"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))
    lines = _placed_lines(docs, leading_words, min_documents)
    found = recurring_lines(lines, min_documents, agreement, leading_words)
    dropped = (lines.select("doc_id", "copy", "at", "line").join(found, "line").where("doc_id > first_id")
               .groupBy("doc_id", "copy").agg(F.collect_set("at").alias("dropped")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return (docs.join(dropped, ["doc_id", "copy"], "left").withColumn("lines", F.split("text", "\n"))
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.col("text"))
                    .otherwise(F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")).alias("text"), "row"))


def with_own_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with recurring lines dropped from ``text``; all rows and columns stay."""
    return drop_recurring_lines(docs).select(
        *[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that recur across the corpus."""
    return drop_recurring_lines(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("row")
