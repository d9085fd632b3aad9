"""Label and feature encoders fitted on training rows and applied to any table.

Vocabularies are collected once (they are small and size-checked) and applied as literal
array lookups, which keeps the encoders inside generated code and lets the same fitted
state score a population of any size without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.expressions import nan_to_null

MAX_VOCABULARY = 100_000
UNSEEN_CODE = -1
MISSING_CODE = -2
MISSING_LEVEL = "missing"


def vocabulary(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values of ``column`` in ascending binary string order."""
    rows = (df.select(F.col(f"`{column}`").cast("string").alias("v")).filter(F.col("v").isNotNull()).distinct()
              .orderBy(F.col("v").cast("binary")).limit(MAX_VOCABULARY + 1).collect())
    if len(rows) > MAX_VOCABULARY:
        raise ValueError(f"{column} has more than {MAX_VOCABULARY} distinct values")
    return [r[0] for r in rows]


def index_of(col: str | Column, values: list[str]) -> Column:
    """0-based position of the value in ``values``; -1 when absent, NULL when null."""
    c = F.col(col) if isinstance(col, str) else col
    if not values:
        return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(F.lit(-1))
    return (F.array_position(F.array(*[F.lit(v) for v in values]), c.cast("string")) - 1).cast("int")


@dataclass
class LabelEncoding:
    """Sorted class names to 0..K-1."""

    column: str
    classes: list[str]

    def encode(self, col: str | Column | None = None) -> Column:
        return index_of(col if col is not None else self.column, self.classes)

    def decode(self, index_col: str | Column) -> Column:
        c = F.col(index_col) if isinstance(index_col, str) else index_col
        return F.get(F.array(*[F.lit(v) for v in self.classes]), c.cast("int"))


def fit_label_encoding(df: DataFrame, column: str) -> LabelEncoding:
    return LabelEncoding(column, vocabulary(df, column))


@dataclass
class OrdinalEncoding:
    """Training levels to 0..n-1; unseen non-null values get -1, missing values -2."""

    column: str
    levels: list[str]

    def encode(self, col: str | Column | None = None) -> Column:
        c = F.col(f"`{self.column}`") if col is None else (F.col(col) if isinstance(col, str) else col)
        return F.when(c.isNull(), F.lit(MISSING_CODE)).otherwise(index_of(c, self.levels)).cast("int")


def fit_ordinal(df: DataFrame, column: str) -> OrdinalEncoding:
    return OrdinalEncoding(column, vocabulary(df, column))


def align_category(col: str | Column, levels: list[str]) -> Column:
    """The value if it is a training level, else ``missing`` (null and unseen alike)."""
    c = F.col(col) if isinstance(col, str) else col
    if not levels:
        return F.lit(MISSING_LEVEL)
    return F.when(c.isin(*levels), c).otherwise(F.lit(MISSING_LEVEL))


def missing_flag(col: str | Column) -> Column:
    """1 if the value is null or NaN, else 0."""
    c = F.col(col) if isinstance(col, str) else col
    return nan_to_null(c.cast("double")).isNull().cast("int")


def missing_indicators_long(df: DataFrame, key: str, features: list[str]) -> DataFrame:
    """One row per key and feature: ``is_missing`` 0/1."""
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), missing_flag(f).alias("is_missing")) for f in features])
    return df.select(key, F.explode(entries).alias("_e")).select(key, "_e.feature", "_e.is_missing")


@dataclass
class TargetEncoding:
    """Smoothed mean class index per level: ``lambda*mean + (1-lambda)*prior`` with
    ``lambda = sigmoid((n - min_samples) / smoothing)``; unseen and null get the prior."""

    column: str
    prior: float
    table: DataFrame  # (level, encoded)

    def apply(self, df: DataFrame, out: str = "encoded", broadcast_limit: int = 1_000_000) -> DataFrame:
        table = self.table.withColumnRenamed("level", "_level")
        if self.table.count() <= broadcast_limit:
            table = F.broadcast(table)
        joined = df.join(table, df[self.column] == table["_level"], "left")
        return joined.withColumn(out, F.coalesce(F.col("_enc"), F.lit(self.prior))).drop("_level", "_enc")


def fit_target_encoding(df: DataFrame, column: str, y: str, min_samples: float = 20.0,
                        smoothing: float = 0.2) -> TargetEncoding:
    prior = df.agg(F.avg(F.col(y).cast("double"))).first()[0]
    stats = (df.filter(F.col(column).isNotNull()).groupBy(column)
               .agg(F.count(F.lit(1)).alias("_n"), F.avg(F.col(y).cast("double")).alias("_m")))
    lam = 1.0 / (1.0 + F.exp(-(F.col("_n") - F.lit(min_samples)) / F.lit(smoothing)))
    table = stats.select(F.col(column).alias("level"),
                         (lam * F.col("_m") + (1 - lam) * F.lit(prior)).alias("_enc"))
    return TargetEncoding(column, float(prior), table)


def class_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Row weight ``n / (K * n_class)``; each class's weights sum to ``n / K``."""
    return df.withColumn(out, weight_expr(fit_class_weights(df, label), label))


def fit_class_weights(df: DataFrame, label: str) -> dict[str, float]:
    """Balancing weight of each class, from one grouped count (one row per class)."""
    counts = dict(df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).limit(MAX_VOCABULARY + 1).collect())
    if len(counts) > MAX_VOCABULARY:
        raise ValueError(f"{label} has more than {MAX_VOCABULARY} classes")
    n, k = sum(counts.values()), len(counts)
    return {c: n / (k * nc) for c, nc in counts.items()}


def weight_expr(weights: dict, label: str | Column) -> Column:
    """Literal lookup of a per-class weight."""
    c = F.col(label) if isinstance(label, str) else label
    expr = None
    for cls, w in weights.items():
        cond = c.isNull() if cls is None else (c == F.lit(cls))
        expr = F.when(cond, F.lit(float(w))) if expr is None else expr.when(cond, F.lit(float(w)))
    return expr if expr is not None else F.lit(None).cast("double")
