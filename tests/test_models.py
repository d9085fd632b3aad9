"""Learned models: held-out quality against the class prior, probability laws, persistence
and exactness of the tree attributions."""

from __future__ import annotations

import itertools
from math import factorial

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.models import learners as L
from cohortlens.models.persona import InnerStack, fit_model, fit_persona, fit_stack, fold_column, load_model, save_model
from cohortlens.models.shap import _joined, explain_batch, leaf_paths, shap_values
from cohortlens.operators.importance import permuted_rows
from cohortlens.operators.split import stratified_split, stratum_key
from cohortlens.plans import modeling as MD
from cohortlens.session import job_dir

from conftest import sf_dir


@pytest.fixture(scope="module")
def split(spark):
    v = MD.training_survey(spark, sf_dir("sf0.01"))
    task = MD.survey_task(v)
    tagged = stratified_split(v.withColumn("_s", stratum_key(task.label)), "hcp_id", "_s", 0.2, 42).drop("_s")
    tagged = tagged.persist()
    return task, tagged.filter("split = 'train'").drop("split"), tagged.filter("split = 'test'").drop("split")


def _accuracy(model, task, rows):
    scored = model.score(rows, ["hcp_id", task.label])
    return scored.select(F.avg((F.col("prediction") == F.col(task.label)).cast("double"))).first()[0]


def _prior(task, train, test):
    top = train.groupBy(task.label).count().orderBy(F.desc("count")).first()[0]
    return test.select(F.avg((F.col(task.label) == top).cast("double"))).first()[0]


@pytest.mark.parametrize("learner", [MD.subsampled_forest(), MD.boosted(False)], ids=["forest", "boosted"])
def test_beats_class_prior_and_sums_to_one(spark, split, learner):
    task, train, test = split
    model = fit_persona(task, train, learner)
    assert _accuracy(model, task, test) > _prior(task, train, test)
    sums = model.proba(test).select(F.aggregate("proba", F.lit(0.0), lambda a, b: a + b).alias("s"))
    assert sums.agg(F.max(F.abs(F.col("s") - 1.0))).first()[0] < 1e-9


def test_reloaded_model_scores_identically(spark, split):
    task, train, test = split
    model = fit_persona(task, train, MD.subsampled_forest())
    path = save_model(spark, model, job_dir(spark, "test_roundtrip"))
    again = load_model(spark.newSession(), path)
    a = {r["hcp_id"]: r["proba"] for r in model.score(test).collect()}
    b = {r["hcp_id"]: r["proba"] for r in again.score(test).collect()}
    assert a.keys() == b.keys()
    assert max(abs(x - y) for k in a for x, y in zip(a[k], b[k])) < 1e-12


def test_attributions_add_up_to_probabilities(spark, split):
    task, train, test = split
    model = fit_persona(task, train, L.SubsampledForest(trees=5, depth=4, seed=3))
    values = shap_values(model, test, "hcp_id")
    sums = values.groupBy("hcp_id", "class_index").agg((F.sum("value") + F.first("base_value")).alias("total"))
    probs = model.proba(test).select("hcp_id", F.posexplode("proba").alias("class_index", "p"))
    gap = sums.join(probs, ["hcp_id", "class_index"]).agg(F.max(F.abs(F.col("total") - F.col("p")))).first()[0]
    assert gap < 1e-6


def _brute_force(x, paths, n_features, n_classes):
    """Shapley values of the path-dependent value function by enumerating subsets."""
    def value(subset):
        total = np.zeros(n_classes)
        for conds, feats, _zero, leaf in paths:
            w = 1.0
            for (f, thr, left, frac) in conds:
                if f in subset:
                    ok = (x[f] <= thr) if left else (x[f] > thr)
                    w *= 1.0 if ok else 0.0
                else:
                    w *= frac
            total += w * leaf
        return total
    phi = np.zeros((n_features, n_classes))
    players = list(range(n_features))
    for i in players:
        others = [p for p in players if p != i]
        for size in range(len(others) + 1):
            for s in itertools.combinations(others, size):
                weight = factorial(size) * factorial(n_features - size - 1) / factorial(n_features)
                phi[i] += weight * (value(set(s) | {i}) - value(set(s)))
    return phi


def test_closed_form_matches_enumeration():
    # A made-up tree: root splits on feature 0, its left child on feature 1 and again on 0.
    paths = [
        ([(0, 0.5, True, 0.6), (1, 2.0, True, 0.5)], [0, 1], np.array([0.6, 0.5]), np.array([0.9, 0.1])),
        ([(0, 0.5, True, 0.6), (1, 2.0, False, 0.5), (0, 0.2, True, 0.25)], [0, 1],
         np.array([0.15, 0.5]), np.array([0.4, 0.6])),
        ([(0, 0.5, True, 0.6), (1, 2.0, False, 0.5), (0, 0.2, False, 0.75)], [0, 1],
         np.array([0.45, 0.5]), np.array([0.7, 0.3])),
        ([(0, 0.5, False, 0.4)], [0], np.array([0.4]), np.array([0.2, 0.8])),
    ]
    for x in (np.array([0.1, 1.0, 7.0]), np.array([0.3, 3.0, 0.0]), np.array([0.9, 0.0, 1.0])):
        phi, _ = explain_batch(x[None, :], paths, 3, 2)
        assert np.allclose(phi[0], _brute_force(x, paths, 3, 2), atol=1e-12)
        assert np.allclose(phi[0, 2], 0.0)


def test_neighbouring_leaves_are_explained_together():
    rng = np.random.default_rng(1)
    x = rng.random((2000, 3))
    y = np.eye(2)[(x[:, 0] + x[:, 1] * x[:, 2] > 0.7).astype(int)]
    paths = leaf_paths(L.SubsampledForest(trees=1, depth=5, row_share=1.0, column_share=1.0).learn(x, y))
    assert len(list(_joined(paths))) < len(paths) / 2
    # Deeper paths have more tests than neighbours may share.
    deep = leaf_paths(L.SubsampledForest(trees=1, depth=12, leaf_rows=1, row_share=1.0, column_share=1.0).learn(x, y))
    assert max(len(splits) for splits, _, _, _ in deep) > 8
    for found in (paths, deep):
        phi, _ = explain_batch(x[:4], found, 3, 2)
        for row, values in zip(x[:4], phi):
            assert np.allclose(values, _brute_force(row, found, 3, 2), atol=1e-12)


def test_any_mllib_classifier_plugs_in(spark, split):
    from pyspark.ml.classification import DecisionTreeClassifier
    task, train, test = split
    model = fit_persona(task, train, L.EstimatorLearner(DecisionTreeClassifier(maxDepth=4, seed=7)))
    assert _accuracy(model, task, test) > _prior(task, train, test)
    path = save_model(spark, model, job_dir(spark, "test_estimator"))
    again = load_model(spark, path)
    a = {r["hcp_id"]: r["prediction"] for r in model.score(test).collect()}
    b = {r["hcp_id"]: r["prediction"] for r in again.score(test).collect()}
    assert a == b


def test_each_tree_of_a_balanced_forest_has_its_own_sample():
    y = np.eye(3)[[0] * 20 + [1] * 50 + [2] * 130]
    draws = [L.BalancedForest().draw(y, np.random.default_rng((7, t))) for t in range(6)]
    for rows in draws:
        assert y[rows].sum(axis=0).tolist() == [20, 20, 20]
    assert len({tuple(rows) for rows in draws}) == 6


def _rows(spark, n=400, shares=False):
    """Made-up rows whose class follows from the features, the third class being rare."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, 4))
    y = np.eye(3)[np.where(x[:, 3] > 1.3, 2, (x[:, 0] + x[:, 1] > 0).astype(int))]
    y = 0.8 * y + 0.2 / 3 if shares else y
    from pyspark.ml.functions import array_to_vector
    table = spark.createDataFrame([(a, b) for a, b in zip(x.tolist(), y.tolist())], "x array<double>, target array<double>")
    return table.select(array_to_vector("x").alias("features"), "target")


@pytest.mark.parametrize("learner", [L.BoostedOneVsRest(patience=5), L.BoostedOneVsRest(balanced=True), L.SoftmaxBoost(rounds=40), L.SoftmaxBoost(patience=3),
                                     L.BalancedForest(trees=70), L.SubsampledForest(), L.SoftForest(), L.LogisticMeta(), L.LogisticMeta(penalty="l1")], ids=str)
def test_learners_fit_store_and_load(spark, tmp_path, learner):
    rows = _rows(spark, shares=isinstance(learner, (L.SoftmaxBoost, L.SoftForest)))
    first, second = L.fit_all(rows, [learner, learner])
    first.save(spark, str(tmp_path / "model"))
    again = L.load_fitted(spark, str(tmp_path / "model"))
    found = [[r.proba for r in m.proba(rows).collect()] for m in (first, second, again)]
    assert found[0] == found[1] == found[2]
    truth = [int(np.argmax(r.target)) for r in rows.collect()]
    assert np.mean([int(np.argmax(p)) == t for p, t in zip(found[0], truth)]) > 0.85
    assert np.allclose(np.sum(found[0], axis=1), 1)


def test_trees_are_stored_in_sessions_without_arrow(spark, tmp_path):
    plain = spark.newSession()
    plain.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    rows = _rows(spark)
    model = L.fit_all(rows, [L.BoostedOneVsRest(rounds=2)])[0]
    model.save(plain, str(tmp_path / "model"))
    again = L.load_fitted(plain, str(tmp_path / "model"))
    assert again.proba(rows).collect() == model.proba(rows).collect()


@pytest.mark.parametrize("learner", [L.SoftmaxBoost(rounds=5), L.SoftForest(trees=3, depth=4)], ids=str)
def test_names_split_as_their_indicators_do(monkeypatch, learner):
    rng = np.random.default_rng(8)
    names, x = rng.integers(0, 6, 600), rng.normal(size=(600, 2))
    y = np.eye(2)[((names == 2) | (x[:, 0] + (names == 4) > 1)).astype(int)]
    monkeypatch.setattr(L._Forest, "columns", lambda self, n: n)
    wide = np.column_stack([x, names[:, None] == np.arange(6)]).astype(float)
    narrow = np.column_stack([x, 1e9 + names])
    model = learner.learn(narrow, y, (2,))
    assert np.allclose(model.shares(narrow), learner.learn(wide, y).shares(wide))
    # Rows of an unknown or a missing name have no indicator.
    unseen = np.column_stack([x, np.zeros((600, 6))])
    for number in (5.0, -1.0):
        assert np.allclose(model.shares(np.column_stack([x, np.full(600, number)])), learner.learn(wide, y).shares(unseen))


def test_balancing_raises_the_recall_of_the_rare_class(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 3))
    y = np.eye(2)[(x[:, 0] + rng.normal(size=3000) > 2.2).astype(int)]
    recalls = []
    for balanced in (False, True):
        model = L.BoostedOneVsRest(balanced=balanced).learn(x[:2000], y[:2000])
        recalls.append((model.shares(x[2000:]).argmax(axis=1) == 1)[y[2000:, 1] == 1].mean())
    assert recalls[1] > recalls[0]


def test_large_fits_see_a_bounded_sample(spark, monkeypatch):
    monkeypatch.setattr(L, "MAX_ROWS", 100)
    model = L.fit_all(_rows(spark), [L.BalancedForest(trees=L.PART_TREES + 1, depth=1)])[0]
    assert len(model.trees.roots) == L.PART_TREES + 1
    covers = model.trees.cover[model.trees.roots]
    assert 0 < covers.max() < 100


@pytest.mark.parametrize("learner", [L.BoostedOneVsRest(rounds=3), L.SoftmaxBoost(rounds=3), L.BalancedForest(trees=4, depth=4), L.SubsampledForest(trees=4, depth=4)])
@pytest.mark.parametrize("nominal", [(), (5,)])
def test_large_fits_grow_the_same_trees_as_small_ones(monkeypatch, learner, nominal):
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.random((3000, 3)), rng.random(3000) < 0.1, np.ones(3000), rng.integers(-1, 9, 3000)])
    y = np.eye(3)[(2 * x[:, 0] + x[:, 3] + (x[:, 5] == 4) * rng.random(3000)).astype(int) % 3]
    shares = []
    for cells in (1, 1 << 40):
        monkeypatch.setattr(L.TR, "BLOCK_CELLS", cells)
        shares.append(learner.learn(x, y, nominal).shares(x))
    assert shares[0] == pytest.approx(shares[1]) and ((shares[0] > shares[0].mean(axis=0)) & (y == 1)).any(axis=1).mean() > 0.5


def test_stack_learns_from_other_folds(spark, split):
    task, train, test = split
    inner = InnerStack((MD.balanced_forest(), MD.subsampled_forest()))
    model = fit_stack(task, train, [inner, MD.boosted()], L.LogisticMeta(), k=2)
    assert _accuracy(model, task, test) > _prior(task, train, test)
    path = save_model(spark, model, job_dir(spark, "test_stack"))
    assert load_model(spark, path).score(test).orderBy("hcp_id").collect() == model.score(test).orderBy("hcp_id").collect()
    with pytest.raises(ValueError, match="no model"):
        fit_model(task, train, [])


def test_out_of_fold_rows_do_not_see_their_labels(spark, split):
    task, train, _ = split
    folds = []
    for labels in ("same", "changed"):
        rows = fold_column(task, train, 3, 42, "oof")
        changed = F.when((F.col("_fold") == 1) & F.lit(labels == "changed"), F.lit(task.classes[0])).otherwise(F.col(task.label))
        rows = rows.withColumn(task.label, changed)
        model = fit_persona(task, rows.where("_fold <> 1"), MD.boosted())
        folds.append(model.score(rows.where("_fold = 1")).orderBy("hcp_id").collect())
    assert folds[0] == folds[1]


def test_shuffled_rows_are_spread_over_the_cluster(spark):
    rows = spark.range(1000).select("id", F.col("id").cast("double").alias("a"))
    found = permuted_rows(rows, "id", ["a"], 2, 1)
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > spark.sparkContext.defaultParallelism and sum(sizes) == 2000 and max(sizes) < 500


def test_shuffles_are_permutations_within_groups(spark):
    rows = spark.createDataFrame([(i, f"g{i % 3}", float(i), float(-i)) for i in range(50)] + [(99, "alone", 1.0, 2.0)], "id long, g string, a double, b double")
    found = permuted_rows(rows, "id", ["a", "b"], 4, 1, "g").collect()
    assert len(found) == 51 * 8
    for feature in "ab":
        for repeat in range(1, 5):
            part = [r for r in found if (r._feature, r._repeat) == (feature, repeat)]
            for g in ("g0", "g1", "g2", "alone"):
                own = {r.id: r[feature] for r in part if r.g == g}
                real = {r.id: r[feature] for r in rows.where(F.col("g") == g).collect()}
                assert sorted(own.values()) == sorted(real.values()) and (g == "alone" or own != real)
                assert all(r["b" if feature == "a" else "a"] == (-r.id if feature == "a" else r.id) for r in part if r.g == g and g != "alone")


def test_numbers_are_counted_as_if_sorted():
    values = np.array([7, 0, 7, 3])
    for size in (8, 1000):
        found, place = L.TR.numbered(values, size)
        assert found.tolist() == [0, 3, 7] and place.tolist() == [2, 0, 2, 1]


@pytest.mark.parametrize("nominal", [(), (0, 2)], ids=["ordered", "named"])
@pytest.mark.parametrize("learner", [L.SubsampledForest(trees=7, depth=6), L.SoftmaxBoost(rounds=5, depth=3)], ids=["forest", "boosted"])
def test_small_trees_find_leaves_by_bits(learner, nominal):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 12, (3000, 4)).astype(float)
    y = np.eye(3)[(x[:, 0] * x[:, 1] + x[:, 2]).astype(int) % 3]
    trees = learner.learn(x[:2000], y[:2000], nominal).trees
    # Values between, below and above those seen, and names never seen.
    new = np.vstack([x[2000:], x[2000:] + 0.5, x[:9] - 20, x[:9] + 20])
    assert np.array_equal(trees._leaves_by_bits()(new), trees._leaves_by_steps()(new))


def test_large_trees_find_leaves_by_steps():
    x = np.random.default_rng(3).random((3000, 3))
    trees = L.SubsampledForest(trees=2, depth=12).learn(x, np.eye(2)[(x.sum(axis=1) * 9).astype(int) % 2]).trees
    assert trees._leaves_by_bits() is None
    assert np.isfinite(trees.apply(x)).all()
