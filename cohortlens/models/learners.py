"""Persona learners: how each model family is fitted, scored, stored and loaded.

A learner fits on rows with a ``features`` vector and ``target``, an array of K class shares (one 1
for a labelled row), and yields a fitted model whose ``proba`` method appends ``proba``: an array of
K class probabilities in class order.

* :class:`BoostedOneVsRest` - boosted trees, one model per class against the rest, probabilities
  normalised over classes; optionally class-balanced.
* :class:`SoftmaxBoost` - boosted trees that minimise the soft log loss; optional early stopping.
* :class:`BalancedForest` - a random forest, each tree grown on a class-balanced bootstrap
  of its own (the smallest class's size drawn from every class).
* :class:`SoftForest` - a random forest on shares.
* :class:`SubsampledForest` - a random forest with row and column subsampling.
* :class:`LogisticMeta` - multinomial logistic regression (L1 or L2), class-balanced in hard mode.
* :class:`EstimatorLearner` - any MLlib probabilistic classifier, as given.

A model of one of the first six families is fitted within a task, and all fits of a call or of a whole search run side by
side (:func:`fit_all`). A task holds at most about ``MAX_ROWS`` rows: where there are more, each
fit gets a random sample of its own, and a large forest is made of several fits. An
:class:`EstimatorLearner` has no such bound, as MLlib spreads a single fit over the cluster.
"""

from __future__ import annotations

import contextvars
import importlib
import io
import json
import pickle
import sys
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.models import trees as TR
from cohortlens.models.features import FEATURES, LABEL, TARGET, WEIGHT

PROBA = "proba"
MAX_THREADS = 8
# A fit sees about so many rows at most.
MAX_ROWS = 100_000
# Larger forests are grown in parts of so many trees.
PART_TREES = 50

# Fits and scores run in Python workers, which then need NumPy and pandas but not this package on their path.
for _module in (__name__, TR.__name__):
    cloudpickle.register_pickle_by_value(sys.modules[_module])


def run_parallel(fns, threads: int = MAX_THREADS):
    """Run independent steps as concurrent Spark jobs; results in submission order.

    Only the outermost call fans out: calls made from one of its threads run their work in
    that thread, so nested fits (the folds of a stack's member) keep at most ``threads``
    jobs in flight instead of multiplying the thread count per level."""
    fns = list(fns)
    if len(fns) <= 1 or threading.current_thread().name.startswith("fit"):
        return [f() for f in fns]
    with ThreadPoolExecutor(max_workers=min(threads, len(fns)), thread_name_prefix="fit") as pool:
        return [f.result() for f in [pool.submit(contextvars.copy_context().run, fn) for fn in fns]]


def normalised(cols: list[Column]) -> Column:
    """Array of the columns divided by their sum (uniform when the sum is 0)."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    k = len(cols)
    return F.array(*[F.when(total > 0, c / total).otherwise(F.lit(1.0 / k)) for c in cols])


def write_meta(spark: SparkSession, path: str, meta: dict) -> None:
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
        f"{path}/meta")


def read_meta(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/meta").first()[0])


# ----------------------------------------------------------------------------- fitted models

def _rows_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long arrays of numbers as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class _Fitted:
    """A model that turns a matrix of features into one of class shares, by ``shares``."""

    def proba(self, df: DataFrame, method: str = "shares") -> DataFrame:
        """``df`` with ``proba``: what ``method`` gives for each row's ``features``."""
        model = df.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("array<double>")
        def answer(features: pa.Array) -> pa.Array:
            if not len(features):
                return pa.array([], pa.list_(pa.float64()))
            found = getattr(model.value, method)(_rows_of(features))
            return pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())
        return df.withColumn(PROBA, answer(vector_to_array(F.col(FEATURES))))


@dataclass(frozen=True)
class TreesModel(_Fitted):
    """An ensemble of trees. ``link`` tells what the sum of a row's leaves and ``start`` is: its class ``shares``, the
    margins of models of one class against the rest (``sigmoid``) or those of one model of all classes (``softmax``)."""

    trees: TR.Trees
    start: tuple[float, ...]
    link: str = "shares"

    def margins(self, x: np.ndarray) -> np.ndarray:
        return self.trees.apply(x) + self.start

    def shares(self, x: np.ndarray) -> np.ndarray:
        found = self.margins(x)
        if self.link != "shares":
            found = LINKS[self.link](found)
        return found / found.sum(axis=1, keepdims=True)

    def save(self, spark: SparkSession, path: str) -> None:
        t = self.trees
        nodes = pa.table({"node": np.arange(len(t.feature)), "feature": t.feature, "threshold": t.threshold, "left_child": t.left,
                          "value": pa.array(list(t.value), pa.list_(pa.float64())), "cover": t.cover})
        spark.createDataFrame(nodes).write.mode("overwrite").parquet(f"{path}/nodes")
        write_meta(spark, path, {"kind": "TreesModel", "roots": t.roots.tolist(), "start": list(self.start), "link": self.link,
                                 "nominal": list(t.nominal)})

    @staticmethod
    def load(spark: SparkSession, path: str, meta: dict) -> "TreesModel":
        nodes = spark.read.parquet(f"{path}/nodes").toPandas().sort_values("node")
        columns = (nodes[c].to_numpy() for c in ("feature", "threshold", "left_child"))
        return TreesModel(TR.Trees(np.array(meta["roots"]), *columns, np.stack(nodes["value"].to_numpy()), nodes["cover"].to_numpy(),
                                   tuple(meta.get("nominal", ()))),
                          tuple(meta["start"]), meta["link"])


LINKS = {"sigmoid": TR.sigmoid, "softmax": TR.softmax}


@dataclass(frozen=True)
class LogisticModel(_Fitted):
    """Coefficients per feature and class, the constants in the last row."""

    coefficients: np.ndarray

    def shares(self, x: np.ndarray) -> np.ndarray:
        return TR.softmax(x @ self.coefficients[:-1] + self.coefficients[-1])

    def save(self, spark: SparkSession, path: str) -> None:
        write_meta(spark, path, {"kind": "LogisticModel", "coefficients": self.coefficients.tolist()})

    @staticmethod
    def load(spark: SparkSession, path: str, meta: dict) -> "LogisticModel":
        return LogisticModel(np.array(meta["coefficients"]))


# ----------------------------------------------------------------------------- learners fitted in tasks

def balancing(y: np.ndarray) -> np.ndarray:
    """Row weights that give each class the same total."""
    sizes = y.sum(axis=0)
    return y @ np.divide(len(y), (sizes > 0).sum() * sizes, out=np.zeros_like(sizes), where=sizes > 0)


class _Learner:
    """A learner with ``learn(x, y, nominal)``, from a matrix of features and one of class shares to a fitted model.
    The numbers in the ``nominal`` columns are names without an order; trees may part each name from all others."""

    takes_names = True

    def parts(self) -> list["_Learner"]:
        """Learners that can be fitted apart; their trees together are the model."""
        return [self]

    def shortened(self, share: float) -> "_Learner":
        """The learner with only a share of its rounds or trees."""
        size = "trees" if hasattr(self, "trees") else "rounds"
        return replace(self, **{size: max(1, round(share * getattr(self, size)))})


@dataclass(frozen=True)
class BoostedOneVsRest(_Learner):
    rounds: int = 20
    learning_rate: float = 0.1
    depth: int = 3
    balanced: bool = False
    patience: int = 0
    seed: int = 42

    def learn(self, x: np.ndarray, y: np.ndarray, nominal: tuple[int, ...] = ()) -> TreesModel:
        weights = balancing(y) if self.balanced else np.ones(len(y))
        grown, start = TR.boosted(x, y, weights, TR.sigmoid, self.rounds, self.learning_rate, self.depth, self.patience, self.seed, nominal)
        return TreesModel(grown, tuple(start.tolist()), "sigmoid")


@dataclass(frozen=True)
class SoftmaxBoost(_Learner):
    rounds: int = 20
    learning_rate: float = 0.1
    depth: int = 3
    patience: int = 0
    seed: int = 42

    def learn(self, x: np.ndarray, y: np.ndarray, nominal: tuple[int, ...] = ()) -> TreesModel:
        grown, start = TR.boosted(x, y, np.ones(len(y)), TR.softmax, self.rounds, self.learning_rate, self.depth, self.patience, self.seed, nominal)
        return TreesModel(grown, tuple(start.tolist()), "softmax")


class _Forest(_Learner):
    """A forest with ``trees``, ``depth`` and ``seed``; ``draw(y, rng)`` gives the rows of one tree."""

    leaf_rows = 1

    def parts(self) -> list["_Learner"]:
        sizes = [min(PART_TREES, self.trees - at) for at in range(0, self.trees, PART_TREES)]
        return [replace(self, trees=n, seed=self.seed + 1000 * i) for i, n in enumerate(sizes)]

    def columns(self, n: int) -> int:
        """How many random features a node sees."""
        return max(1, round(n ** 0.5))

    def learn(self, x: np.ndarray, y: np.ndarray, nominal: tuple[int, ...] = ()) -> TreesModel:
        grown = TR.forest(x, y, self.trees, self.depth, self.columns(x.shape[1]), self.leaf_rows, lambda rng: self.draw(y, rng), self.seed, nominal)
        return TreesModel(grown, (0.0,) * y.shape[1])


@dataclass(frozen=True)
class BalancedForest(_Forest):
    """Forest of trees that are each grown on a class-balanced bootstrap of their own."""

    trees: int = 60
    depth: int = 8
    seed: int = 42

    def draw(self, y: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        classes = [rows for c in y.T if len(rows := np.flatnonzero(c > 0.5))]
        return np.concatenate([rng.choice(rows, min(map(len, classes))) for rows in classes])


@dataclass(frozen=True)
class SubsampledForest(_Forest):
    trees: int = 60
    depth: int = 6
    row_share: float = 0.8
    column_share: float = 0.8
    leaf_rows: int = 5
    seed: int = 42

    def columns(self, n: int) -> int:
        return max(1, round(n * self.column_share))

    def draw(self, y: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        return rng.permutation(len(y))[:max(1, round(self.row_share * len(y)))]


@dataclass(frozen=True)
class SoftForest(_Forest):
    """Forest whose leaves hold the mean shares of bootstrapped rows."""

    trees: int = 60
    depth: int = 8
    seed: int = 42

    def draw(self, y: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        return rng.integers(0, len(y), len(y))


@dataclass(frozen=True)
class LogisticMeta(_Learner):
    """Multinomial logistic regression with strength ``C``, which divides the penalty."""

    C: float = 1.0
    penalty: str = "l2"
    steps: int = 300
    mode: str = "hard"

    takes_names = False

    def shortened(self, share: float) -> "LogisticMeta":
        return self

    def learn(self, x: np.ndarray, y: np.ndarray, nominal: tuple[int, ...] = ()) -> LogisticModel:
        if nominal:
            raise ValueError("a logistic regression takes no nominal features")
        return LogisticModel(TR.logistic(x, y, balancing(y) if self.mode == "hard" else np.ones(len(y)), self.C, self.penalty, self.steps))


def in_tasks(rows: DataFrame, fits: int, work, schema: str) -> DataFrame:
    """``work(number, table)`` for each of ``fits`` fits, side by side, on the rows that carry its number in
    ``fit`` (an Arrow table, in an order that depends on the rows' content alone)."""
    def one(table: pa.Table) -> pa.Table:
        return work(table.column("fit")[0].as_py(), table.sort_by("place"))
    return rows.repartitionById(fits, F.col("fit")).groupBy("fit").applyInArrow(one, schema)


def drawn_share(rows: DataFrame) -> float:
    """The share of the rows that one fit may see."""
    return min(1.0, MAX_ROWS / max(rows.count(), 1))


def drawn(share: float) -> Column:
    """True for the rows that the fit numbered ``fit`` sees; ``place`` is a hash of the row."""
    return F.pmod(F.xxhash64("place", "fit"), F.lit(1 << 20)) < share * (1 << 20)


def fit_all(df: DataFrame, learners: list, nominal: tuple[int, ...] = ()) -> list:
    """Fit every learner on ``features`` and ``target``, all in one Spark job, and return the models."""
    parts = [(i, part) for i, learner in enumerate(learners) if isinstance(learner, _Learner) for part in learner.parts()]
    found: dict[int, list] = {i: [] for i in range(len(learners))}
    if parts:
        rows = df.select(vector_to_array(F.col(FEATURES)).alias("x"), F.col(TARGET).alias("y")).withColumn("place", F.xxhash64("x", "y"))
        share = drawn_share(rows)
        rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(parts) - 1))).alias("fit")).where(drawn(share))

        def learn(number: int, table: pa.Table) -> pa.Table:
            model = parts[number][1].learn(_rows_of(table.column("x")), _rows_of(table.column("y")), nominal)
            return pa.table({"fit": pa.array([number], pa.int32()), "model": pa.array([_packed(model)], pa.binary())})
        for row in sorted(in_tasks(rows, len(parts), learn, "fit int, model binary").collect()):
            found[parts[row["fit"]][0]].append(_unpacked(row["model"]))
        if not all(found[i] for i, _ in parts):
            raise ValueError("no training rows")
    return [_together(found[i]) if found[i] else learner.fit(df) for i, learner in enumerate(learners)]


def _packed(model) -> bytes:
    """A model's arrays and settings, without its class, whose code the driver has."""
    if isinstance(model, LogisticModel):
        return pickle.dumps(model.coefficients)
    return pickle.dumps((tuple(vars(model.trees).values()), model.start, model.link))


def _unpacked(data: bytes):
    found = pickle.load(io.BytesIO(data))
    return LogisticModel(found) if isinstance(found, np.ndarray) else TreesModel(TR.Trees(*found[0]), *found[1:])


def _together(models: list):
    """One forest of the parts of a forest, each tree with the same weight; a single part is the model."""
    if len(models) == 1:
        return models[0]
    total = sum(len(m.trees.roots) for m in models)
    return replace(models[0], trees=TR.joined([replace(m.trees, value=m.trees.value * len(m.trees.roots) / total) for m in models]))


# ----------------------------------------------------------------------------- any MLlib classifier

@dataclass
class EstimatorLearner:
    """Any MLlib probabilistic classifier as a persona learner. It is fitted on one row per class,
    weighted by the class's share where the estimator takes weights, and on the greatest
    share's class alone where it does not; its probability vector becomes ``proba``."""

    estimator: object

    def fit(self, df: DataFrame) -> "EstimatorModel":
        est = self.estimator.copy().setFeaturesCol(FEATURES).setLabelCol(LABEL)
        if est.hasParam("weightCol"):
            est.set(est.getParam("weightCol"), WEIGHT)
            rows = df.select(FEATURES, F.posexplode(TARGET).alias(LABEL, WEIGHT)).where(F.col(WEIGHT) > 0)
        else:
            rows = df.select(FEATURES, (F.array_position(TARGET, F.array_max(TARGET)) - 1).alias(LABEL))
        return EstimatorModel(est.fit(rows), len(df.select(TARGET).first()[0]))


@dataclass
class EstimatorModel:
    model: object
    k: int

    def proba(self, df: DataFrame) -> DataFrame:
        out = self.model.copy().setProbabilityCol("_emp").setRawPredictionCol("_emr").setPredictionCol("_emy").transform(df)
        shares = vector_to_array(F.col("_emp"))
        return out.withColumn(PROBA, normalised([F.coalesce(F.get(shares, c), F.lit(0.0)) for c in range(self.k)])).drop("_emp", "_emr", "_emy")

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/estimator")
        cls = type(self.model)
        write_meta(spark, path, {"kind": "EstimatorModel", "k": self.k,
                                 "class": f"{cls.__module__}.{cls.__qualname__}"})

    @staticmethod
    def load(spark: SparkSession, path: str, meta: dict) -> "EstimatorModel":
        module, _, name = meta["class"].rpartition(".")
        if not module.startswith("pyspark.ml."):
            raise ValueError(f"not an MLlib model class: {meta['class']}")
        cls = getattr(importlib.import_module(module), name)
        return EstimatorModel(cls.load(f"{path}/estimator"), meta["k"])


FITTED_KINDS = {cls.__name__: cls for cls in (TreesModel, LogisticModel, EstimatorModel)}


def load_fitted(spark: SparkSession, path: str):
    meta = read_meta(spark, path)
    kind = meta["kind"]
    if kind in FITTED_KINDS:
        return FITTED_KINDS[kind].load(spark, path, meta)
    from cohortlens.models.persona import load_composite
    return load_composite(spark, path, meta)
