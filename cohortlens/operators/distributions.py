"""Persona distributions of scored tables, and comparisons of the held-out test set with the
scored population, overall and per group.

Each is a grouped count or mean over the scored rows (reduced map-side), followed by work
on the small per-group table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_distribution(df: DataFrame, keys: list[str], pred: str = "y_pred") -> DataFrame:
    """Rows and percent (0-100) per predicted label within each group of ``keys``."""
    counts = df.groupBy(*keys, F.col(pred).alias("label")).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(*keys))
    return counts.withColumn("percent", 100.0 * F.col("count") / total)


def label_distribution_by_group(df: DataFrame, keys: list[str], group: str, pred: str = "y_pred") -> DataFrame:
    """Per group, percent of rows in each label, zero-filled over the labels seen within
    ``keys``.

    One scan and one grouped count; everything after works on the small count table: per
    group a label -> count map and the group total, the label list of each key by a window
    over those rows, then one row per (group, label)."""
    if not keys:
        out = label_distribution_by_group(df.withColumn("_all", F.lit(1)), ["_all"], group, pred)
        return out.drop("_all")
    rows = df.filter(F.col(group).isNotNull())
    counts = rows.groupBy(*keys, group, F.col(pred).alias("label")).agg(F.count(F.lit(1)).alias("_n"))
    entries = F.filter(F.collect_list(F.struct("label", "_n")), lambda e: e["label"].isNotNull())
    per_group = counts.groupBy(*keys, group).agg(F.sum("_n").alias("_gn"),
                                                 F.map_from_entries(entries).alias("_m"))
    seen = F.array_distinct(F.flatten(F.collect_list(F.map_keys("_m")).over(Window.partitionBy(*keys))))
    grid = (per_group.withColumn("_labels", seen)
                     .select(*keys, group, "_gn", "_m", F.explode("_labels").alias("label")))
    share = 100.0 * F.coalesce(F.element_at("_m", F.col("label")), F.lit(0)) / F.col("_gn")
    return grid.select(*keys, group, "label", share.alias("percent"))


def share_distribution_by_group(df: DataFrame, keys: list[str], group: str, probs: list[str]) -> DataFrame:
    """Mean predicted share (fraction 0-1) per group, with the number of scored rows."""
    return df.groupBy(*keys, group).agg(
        F.count(F.lit(1)).alias("n_cohorts"),
        *[F.avg(p).alias(f"mean_{i}") for i, p in enumerate(probs, start=1)])


def share_distribution(by_group: DataFrame, keys: list[str], n_classes: int = 3) -> DataFrame:
    """Percent per class as the plain mean of the group means: every group counts equally."""
    agg = by_group.groupBy(*keys).agg(*[F.avg(f"mean_{i}").alias(f"_m{i}") for i in range(1, n_classes + 1)])
    rows = F.array(*[F.struct(F.lit(i).alias("class_index"), (100.0 * F.col(f"_m{i}")).alias("percent"))
                     for i in range(1, n_classes + 1)])
    return agg.select(*keys, F.explode(rows).alias("_e")).select(*keys, "_e.class_index", "_e.percent")


def distribution_compare(test: DataFrame, population: DataFrame, pred: str = "y_pred") -> DataFrame:
    """Label percentages of the test rows beside those of the population; labels on one
    side only are dropped (inner join on the label)."""
    t = label_distribution(test, [], pred).select("label", F.col("percent").alias("test_percent"))
    p = label_distribution(population, [], pred).select("label", F.col("percent").alias("population_percent"))
    return t.join(p, "label", "inner")


def group_distribution_compare(test: DataFrame, population: DataFrame, group: str,
                               pred: str = "y_pred") -> DataFrame:
    """Per group and label: zero-filled percents of both sides, for groups and labels
    present on both sides."""
    t = label_distribution_by_group(test, [], group, pred).withColumnRenamed("percent", "test_percent")
    p = label_distribution_by_group(population, [], group, pred).withColumnRenamed("percent", "population_percent")
    return t.join(p, [group, "label"], "inner")
