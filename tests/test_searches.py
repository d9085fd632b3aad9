"""Searches: resumable trial logs, features cut from a stored ranking, the cohort search end to end."""

from __future__ import annotations

import inspect
import math
import random

import pytest
from pyspark.sql import functions as F

from cohortlens.models import learners as L
from cohortlens.models.persona import fit_persona
from cohortlens.models.shap import shap_values
from cohortlens.plans import jobs, modeling as MD, selection as S
from cohortlens.plans.cohort_models import load_cohort_model

from conftest import sf_dir


def _proposed(number):
    return S.Candidate(("model",), (L.SoftForest(trees=9 * (number + 1)),), ("f",), None, {"model__trees": number})


def test_restarted_search_runs_only_missing_trials(spark, tmp_path):
    ran = []

    def score(candidates):
        ran.append({n: c.members[0].trees for n, c in candidates.items()})
        return {n: "no rows" if n == 1 else float(n) for n in candidates}
    log = str(tmp_path / "log")
    assert S.TrialLog(spark, "s", None, log).run(9, _proposed, score, True).count() == 9
    # All nine start with a ninth of their trees; the best third of those left goes on, to the full number in the end.
    assert ran == [{n: n + 1 for n in range(9)}, {6: 21, 7: 24, 8: 27}, {8: 81}]
    # Another search in the same log doesn't count.
    S.TrialLog(spark, "other", 1, log).run(1, _proposed, score, True)
    ran.clear()
    trials = S.TrialLog(spark, "s", None, log).run(11, _proposed, score, True)
    assert [sorted(r) for r in ran] == [[9, 10], [10], [10]]
    states = {r.trial_number: (r.state, r.objective) for r in trials.collect()}
    assert states == {**{n: ("PRUNED", float(n)) for n in range(10)}, 1: ("FAIL", None), 8: ("COMPLETE", 8.0), 10: ("COMPLETE", 10.0)}
    assert S.best_of(trials, maximise=True)["trial_number"] == 10


def test_searches_have_full_budgets():
    for job in (jobs.nested_cv, jobs.joint_search, jobs.train_and_evaluate, jobs.train_and_evaluate_cohorts,
                jobs.holdout_tune, jobs.screen_entities, jobs.screen_cohorts):
        budgets = {n: p.default for n, p in inspect.signature(job).parameters.items() if n.endswith("trials")}
        assert budgets and set(budgets.values()) == {20}
    for _, ranges in S.FAMILIES.values():
        drawn = [S.sample(ranges, random.Random(i)) for i in range(300)]
        sizes = [d.get("rounds", d.get("trees")) for d in drawn]
        assert 100 <= min(sizes) < 110 and 290 < max(sizes) <= 300 and max(d["depth"] for d in drawn) >= 10


def test_search_without_a_successful_trial_is_an_error(spark):
    with pytest.raises(RuntimeError, match="no rows"):
        S.TrialLog(spark, "s").run(2, _proposed, lambda candidates: dict.fromkeys(candidates, "no rows"), True)


def test_candidates_take_the_first_ranked_features_and_any_models():
    ranking = [f"f{i}" for i in range(12)]
    task = S.Task("soft", "id", ["a", "b"], sorted(ranking, reverse=True), [], shares=["s1", "s2"])
    found = [S.propose(task, ranking, random.Random(seed), seed) for seed in range(200)]
    assert all(list(c.features) == ranking[:len(c.features)] for c in found)
    assert {len(c.features) for c in found} == set(range(5, 13)) and len({c.names for c in found}) == 7
    assert {type(c.meta) for c in found} == {type(None), L.LogisticMeta, L.SoftmaxBoost}
    for c in found:  # A trial log holds texts.
        again = S.candidate(task, list(c.names), list(c.features), {k: str(v) for k, v in c.params.items()}, c.members[0].seed)
        assert (again.members, again.meta) == (c.members, c.meta)


def test_joint_search_ends_and_prefers_what_scores_best(spark):
    v = MD.training_survey(spark, sf_dir("sf0.001")).persist()
    task = MD.survey_task(v)
    trials, best = S.joint_search(task, v, task.numeric, n_trials=6, k=3)
    states = {r.state: r.n for r in trials.groupBy("state").agg(F.count("*").alias("n")).collect()}
    assert states == {"PRUNED": 5, "COMPLETE": 1}
    assert best["objective"] == trials.where("state = 'COMPLETE'").agg(F.max("objective")).first()[0]
    model = S.fit_best(task, v, best, task.numeric, 3, 42)
    assert model.score(v).count() == v.count()


@pytest.fixture(scope="module")
def cohorts(spark):
    task, _, rows = MD.cohort_training(spark, sf_dir("sf0.001"))
    return task, rows.dropna(subset=task.shares).persist()


def test_boosting_attributions_add_up_to_the_margins(spark, cohorts):
    task, rows = cohorts
    model = fit_persona(task, rows, L.SoftmaxBoost(rounds=2, depth=2, learning_rate=0.3))
    margins = (shap_values(model, rows, "cohort_id").groupBy("cohort_id", "class_index")
               .agg((F.sum("value") + F.first("base_value")).alias("m")).groupBy("cohort_id")
               .agg(F.sort_array(F.collect_list(F.struct("class_index", "m"))).alias("m")))
    for row in model.proba(rows).join(margins, "cohort_id").select("proba", "m").collect():
        exps = [math.exp(m.m) for m in row.m]
        assert [e / sum(exps) for e in exps] == pytest.approx(row.proba)
