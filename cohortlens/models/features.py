"""Feature matrix for the persona models.

Numeric features (NaN as missing, filled with the training median), then ordinal codes
of the categorical features (training levels 0..n-1, unseen -1, missing -2), then 0/1
missing flags of the numeric features. Categories may also be ``nominal``: then each is a number of its own
without a meaning to its order, so there may be any number of them and none has to be known beforehand. Everything is a built-in column expression and
the vector is assembled JVM-side, so scoring a population is one projection.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.expressions import nan_to_null
from cohortlens.operators.encode import OrdinalEncoding, missing_flag, vocabulary

FEATURES = "features"
# One share per class; a labelled row has a 1 at its class.
TARGET = "target"
LABEL = "label"
WEIGHT = "weight"


def name_number(column: str) -> Column:
    """A hash that a double holds exactly; -1 for null."""
    value = F.col(f"`{column}`")
    return F.when(value.isNull(), -1.0).otherwise(F.pmod(F.xxhash64(value), F.lit(1 << 52)).cast("double"))


@dataclass
class FeaturePrep:
    """Fitted preprocessing: medians, category vocabularies and the column order."""

    numeric: list[str]
    categorical: list[str]
    vocab: dict[str, list[str]] = field(default_factory=dict)
    fill: dict[str, float] = field(default_factory=dict)
    flags: bool = True
    nominal: bool = False

    @property
    def nominal_places(self) -> tuple[int, ...]:
        """Where the nominal categories stand in the vector."""
        return tuple(range(len(self.numeric), len(self.numeric) + len(self.categorical))) if self.nominal else ()

    @property
    def names(self) -> list[str]:
        return (list(self.numeric) + [f"{c}_code" for c in self.categorical]
                + ([f"{c}_missing" for c in self.numeric] if self.flags else []))

    def expressions(self) -> list[Column]:
        exprs = [F.coalesce(nan_to_null(F.col(f"`{c}`").cast("double")), F.lit(float(self.fill.get(c, 0.0))))
                 for c in self.numeric]
        exprs += [name_number(c) if self.nominal else OrdinalEncoding(c, self.vocab.get(c, [])).encode().cast("double") for c in self.categorical]
        if self.flags:
            exprs += [missing_flag(f"`{c}`").cast("double") for c in self.numeric]
        return exprs

    def vector(self) -> Column:
        return array_to_vector(F.array(*self.expressions()))

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        missing = [c for c in self.numeric + self.categorical if c not in df.columns]
        if missing:
            raise ValueError(f"table lacks model features: {missing}")
        return df.select(*[F.col(f"`{k}`") for k in keep], self.vector().alias(FEATURES))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "FeaturePrep":
        return FeaturePrep(**json.loads(text))


def fit_feature_prep(df: DataFrame, numeric: list[str], categorical: list[str], flags: bool = True, nominal: bool = False) -> FeaturePrep:
    """Medians (one aggregate) and, unless categories are ``nominal``, vocabularies of the training rows."""
    fill = {}
    if numeric:
        row = df.agg(*[F.percentile_approx(nan_to_null(F.col(f"`{c}`").cast("double")), 0.5, 10000).alias(c)
                       for c in numeric]).first()
        fill = {c: float(row[c]) if row[c] is not None else 0.0 for c in numeric}
    vocab = {} if nominal else {c: vocabulary(df, c) for c in categorical}
    return FeaturePrep(list(numeric), list(categorical), vocab, fill, flags, nominal)
