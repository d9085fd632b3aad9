"""How far two tables' distributions of each feature lie apart.

All features are counted in one pass: rows turn into (feature, value) pairs that are counted per
side before they are shuffled, so a value that a third of all rows hold is one row afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values are summed in runs of this many per feature, so no task sees all values of a feature.
RUNS = 256


def value_counts(rows: DataFrame, text: list[str], numeric: list[str]) -> DataFrame:
    """Rows per side (columns ``survey`` and ``population``), feature and value: ``word`` or
    ``number``, both null where the value is missing. ``rows`` tells its side in ``in_survey``."""
    def entry(name, word, number):
        return F.struct(F.lit(name).alias("feature"), word.cast("string").alias("word"), number.cast("double").alias("number"))

    null = F.lit(None)
    words = [entry(c, F.nullif(F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")), F.lit("")), null) for c in text]
    numbers = [entry(c, null, F.nullif(F.col(c).cast("double"), F.lit(float("nan")))) for c in numeric]
    return (rows.select("in_survey", F.inline(F.array(*words, *numbers)))
                .groupBy("feature", "word", "number")
                .agg(F.count_if("in_survey").alias("survey"), F.count_if(~F.col("in_survey")).alias("population")))


def feature_drift(counts: DataFrame) -> DataFrame:
    """Per feature the rows with a value and the missing fraction of each side, and the drift: half
    the summed difference of the fractions of each word, or the greatest difference of the
    cumulative fractions of numbers. It is null where a side has no value."""
    known = F.col("word").isNotNull() | F.col("number").isNotNull()
    sides = ("survey", "population")
    totals = counts.groupBy("feature").agg(
        *[F.sum(F.when(known, F.col(s)).otherwise(0)).alias(f"{s}_rows") for s in sides],
        *[F.try_divide(F.sum(F.when(~known, F.col(s)).otherwise(0)), F.sum(s)).alias(f"{s}_missing") for s in sides])
    sizes = F.broadcast(totals.select("feature", "survey_rows", "population_rows"))  # one row per feature

    def apart(survey: str, population: str):
        return F.abs(F.try_divide(survey, "survey_rows") - F.try_divide(population, "population_rows"))

    words = (counts.filter(F.col("word").isNotNull()).join(sizes, "feature")
                   .groupBy("feature").agg((F.sum(apart("survey", "population")) / 2).alias("drift")))

    numbers = counts.filter(F.col("number").isNotNull())
    cuts = numbers.groupBy("feature").agg(
        F.percentile_approx("number", [i / RUNS for i in range(1, RUNS)]).alias("cuts"))
    numbers = (numbers.join(F.broadcast(cuts), "feature")
                      .withColumn("run", F.size(F.filter("cuts", lambda c: c < F.col("number")))).drop("cuts"))
    earlier = Window.partitionBy("feature").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = (numbers.groupBy("feature", "run").agg(*[F.sum(s).alias(s) for s in sides])
                     .select("feature", "run", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before")
                                                 for s in sides]))
    within = Window.partitionBy("feature", "run").orderBy("number")
    steps = (numbers.join(F.broadcast(before), ["feature", "run"])  # at most RUNS rows per feature
                    .withColumns({f"{s}_upto": F.col(f"{s}_before") + F.sum(s).over(within) for s in sides}))
    numbers = (steps.join(sizes, "feature")
                    .groupBy("feature").agg(F.max(apart("survey_upto", "population_upto")).alias("drift")))
    return totals.join(words.unionByName(numbers), "feature", "left")
