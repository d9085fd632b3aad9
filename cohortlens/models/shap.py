"""Path-dependent tree Shapley attributions for ensembles of trees, as a distributed job.

The leaf paths of a fitted ensemble (a small table: trees x leaves) are broadcast; each
Arrow batch of rows is then explained with NumPy inside ``mapInPandas``.

For one tree, the path-dependent expectation of the output given a feature subset S is
``sum over leaves L of v_L * prod over path features j of (o_j if j in S else z_j)``, where
``o_j`` is 1 when the row satisfies every split on j along the path and ``z_j`` is the
share of training cover that follows those splits. Its Shapley values have a closed form
per leaf: ``phi_i = v_L (o_i - z_i)`` times the integral over u from 0 to 1 of
``prod over j != i of (z_j (1 - u) + o_j u)``, a polynomial that a few points integrate exactly. Attributions plus
the base value (all features absent) add up to a forest's class probabilities or to the margins
of a boosted model, before these become probabilities.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.models.learners import TreesModel
from cohortlens.models.persona import PersonaModel
from cohortlens.operators.importance import rank_within

# The batch explainer runs in Python workers; shipping this module's functions by value
# means workers need NumPy and pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Neighbouring paths are worked out together if they have no more different tests.
TESTS = 8


def leaf_paths(model: TreesModel) -> list[tuple]:
    """Every leaf's path: its splits (feature, threshold, whether it goes left, share of the cover that goes
    there), their features, the product of these shares for each, and the leaf's value. The first path is the
    start that all rows share."""
    t = model.trees
    paths = [([], [], np.ones(0), np.asarray(model.start))]

    def walk(node: int, splits: list) -> None:
        feature = int(t.feature[node])
        if feature < 0:
            features = sorted({s[0] for s in splits})
            paths.append((splits, features, np.array([np.prod([s[3] for s in splits if s[0] == f]) for f in features]), t.value[node]))
            return
        for child, goes_left in ((int(t.left[node]), True), (int(t.left[node]) + 1, False)):
            walk(child, [*splits, (feature, float(t.threshold[node]), goes_left, t.cover[child] / t.cover[node])])
    for root in t.roots:
        walk(int(root), [])
    return paths


def _joined(paths: list[tuple]):
    """Paths that follow each other with their different tests (feature, threshold), at most ``TESTS`` for several paths.
    The leaves of a small subtree share most of theirs."""
    group, tests = [], {}
    for path in paths:
        own = dict.fromkeys((feature, threshold) for feature, threshold, _, _ in path[0])
        if group and len(tests | own) > TESTS:
            yield group, list(tests)
            group, tests = [], {}
        group.append(path)
        tests |= own
    if group:
        yield group, list(tests)


@functools.cache
def _points(n: int) -> list[tuple[float, float]]:
    """Where to take a polynomial of a degree below ``2 n``, and with which weights, for its integral from 0 to 1."""
    places, weights = np.polynomial.legendre.leggauss(n)
    return list(zip(((places + 1) / 2).tolist(), (weights / 2).tolist()))


def _answers(zero: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Each path feature's attribution per unit of leaf value, for rows that satisfy the features as the columns of ``ones`` tell."""
    found, zero = np.zeros(ones.shape), zero[:, None]
    for u, weight in _points(len(zero) // 2 + 1):
        factors = zero * (1 - u) + ones * u
        found += weight * np.multiply.reduce(factors) / factors
    return found * (ones - zero)


def explain_batch(x: np.ndarray, paths: list[tuple], n_features: int, n_classes: int, nominal: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Attributions ``(rows, features, classes)`` and the base value ``(classes,)``. Rows that pass the same tests
    of some neighbouring paths have the same attributions from these, which are worked out once for each such pattern."""
    columns = np.ascontiguousarray(x.T)
    phi = np.zeros((n_features, n_classes, len(x)))
    base = sum(value * np.prod(zero) for _, _, zero, value in paths)
    for group, tests in _joined(paths):
        marks = [columns[f] != threshold if f in nominal else columns[f] <= threshold for f, threshold in tests]
        long = len(tests) > TESTS
        if long:  # A single path, known by its features instead.
            (splits, features, _, _), = group
            passes = dict(zip(tests, marks))
            marks = [np.all([passes[f, threshold] == left for f, threshold, left, _ in splits if f == feature], axis=0) for feature in features]
        pattern = np.zeros(len(x), np.int64 if len(marks) > 8 else np.uint8)
        for j, mark in enumerate(marks):
            pattern |= mark.astype(pattern.dtype) << j
        patterns = np.arange(1 << len(marks))
        if len(patterns) > len(x):
            patterns, pattern = np.unique(pattern, return_inverse=True)
        pattern = pattern.astype(np.intp)
        passed = (patterns >> np.arange(len(marks))[:, None] & 1).astype(bool)
        sides, places = (~passed, passed), {test: j for j, test in enumerate(tests)}
        found: dict[int, np.ndarray] = {}
        for splits, features, zero, value in group:
            if not features:
                continue
            ones = passed if long else np.ones((len(features), len(patterns)), bool)
            for f, threshold, left, _ in () if long else splits:
                ones[features.index(f)] &= sides[left][places[f, threshold]]
            for f, answer in zip(features, _answers(zero, ones)):
                found[f] = found.get(f, 0) + value[:, None] * answer
        for f, answers in found.items():
            for c in np.flatnonzero(answers.any(axis=1)):
                phi[f, c] += answers[c].take(pattern, mode="clip")  # No pattern is out of bounds, and not to check is faster.
    return phi.transpose(2, 0, 1), base


def shap_values(model: PersonaModel, rows: DataFrame, key: str) -> DataFrame:
    """``(key, feature, class_index, value, base_value)`` for every row, feature and class.
    Features are the model's raw input columns: the attributions of a column's value and of
    its missing flag are summed, which Shapley additivity allows. They add up to a forest's
    probabilities, or to the margins of a boosted model."""
    spark = rows.sparkSession
    k = len(model.task.classes)
    if not isinstance(model.fitted, TreesModel):
        raise TypeError("attributions are computed for ensembles of trees")
    paths = leaf_paths(model.fitted)
    names = model.prep.names
    raw = [n[: -len("_code")] if n.endswith("_code") and n[: -len("_code")] in model.prep.categorical
           else n[: -len("_missing")] if n.endswith("_missing") and n[: -len("_missing")] in model.prep.numeric
           else n for n in names]
    shared = spark.sparkContext.broadcast((paths, len(names), k, model.fitted.trees.nominal))
    key_type = rows.schema[key].dataType.simpleString()

    def explain(batches):
        paths_b, n_feat, n_cls, nominal = shared.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["x"].to_numpy())
            phi, base = explain_batch(x, paths_b, n_feat, n_cls, nominal)
            n = len(pdf)
            yield pd.DataFrame({
                key: np.repeat(pdf[key].to_numpy(), n_feat * n_cls),
                "feature_index": np.tile(np.repeat(np.arange(n_feat), n_cls), n),
                "class_index": np.tile(np.arange(n_cls), n * n_feat),
                "value": phi.reshape(-1),
                "base_value": np.tile(base, n * n_feat),
            })

    feats = rows.select(key, vector_to_array(model.prep.vector()).alias("x"))
    long = feats.mapInPandas(explain, f"{key} {key_type}, feature_index int, class_index int, value double, "
                                      "base_value double")
    mapping = spark.createDataFrame([(i, r) for i, r in enumerate(raw)], "feature_index int, feature string")
    return (long.join(F.broadcast(mapping), "feature_index")
                .groupBy(key, "feature", "class_index")
                .agg(F.sum("value").alias("value"), F.first("base_value").alias("base_value")))


def shap_summary(values: DataFrame, n_classes: int = 3) -> DataFrame:
    """Mean absolute attribution per feature and class, their mean, and the rank by it
    (ties by feature name)."""
    wide = values.groupBy("feature").pivot("class_index", list(range(n_classes))).agg(F.avg(F.abs("value")))
    cols = [F.coalesce(F.col(f"`{c}`"), F.lit(0.0)) for c in range(n_classes)]
    out = wide.select("feature", *[c.alias(f"mean_abs_{i + 1}") for i, c in enumerate(cols)],
                      (sum(cols[1:], cols[0]) / F.lit(float(n_classes))).alias("importance"))
    return rank_within(out, [], "importance", "feature")
