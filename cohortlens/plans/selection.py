"""Model selection: cross-validation of a candidate, hold-out tuning of one model family,
the joint search over features, base models and meta-learner, and nested cross-validation.

Candidates are proposed by a seeded sampler on the driver (a few numbers per trial). One Spark job fits
and scores all candidates of a search on all folds, a task for each candidate and fold. A search halves its
field: all trials start with few rounds or trees, and only the better part goes on to longer ones,
up to the full budget. Trials are logged as a DataFrame (map of parameters, objective, state, timings) and
appended to a trial log table when one is given, so a stopped search runs only the trials that the log lacks.
"""

from __future__ import annotations

import datetime as dt
import functools
import math
import random
from collections.abc import Callable
from dataclasses import dataclass, field, fields, replace

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.models import learners as L
from cohortlens.models.features import fit_feature_prep
from cohortlens.models.persona import Task, class_shares, fit_model, fold_column, prediction_expr
from cohortlens.operators import metrics as M
from cohortlens.operators.prepare import dominant_class
from cohortlens.operators.split import stratum_proportions
from cohortlens.session import cut_lineage, keep

TRIAL_SCHEMA = T.StructType([
    T.StructField("search", T.StringType()), T.StructField("outer_fold", T.IntegerType()),
    T.StructField("trial_number", T.IntegerType()), T.StructField("models", T.ArrayType(T.StringType())),
    T.StructField("n_features", T.IntegerType()), T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("objective", T.DoubleType()), T.StructField("state", T.StringType()),
    T.StructField("started_at", T.TimestampType()), T.StructField("finished_at", T.TimestampType())])


def objective_direction(task: Task) -> bool:
    """True when the objective is maximised (hard: geometric-mean F1), False for soft log loss."""
    return task.mode == "hard"


def score_rows(task: Task, scored: DataFrame, keys: list[str]) -> DataFrame:
    """Objective per group of scored rows (``proba`` present)."""
    if task.mode == "hard":
        pred = scored.withColumn("_pred", prediction_expr(task.classes))
        return M.classification_metrics(pred, keys, task.label, "_pred").select(
            *keys, F.col("gmean_f1").alias("objective"), F.col("sample_size").alias("test_rows"))
    probs = [f"_q{i}" for i in range(task.k)]
    expanded = scored.withColumns({p: F.get(F.col(L.PROBA), i) for i, p in enumerate(probs)})
    return M.soft_log_loss(expanded, keys, task.shares, probs).select(
        *keys, F.col("log_loss").alias("objective"), F.col("n").alias("test_rows"))


# ----------------------------------------------------------------------------- candidates on folds

# The shares of the full rounds or trees with which trials are compared; a third of them goes on each time.
BUDGETS = (1 / 9, 1 / 3, 1.0)
KEPT = 1 / 3


@dataclass(frozen=True)
class Candidate:
    """Base models, the raw features they see and, for several of them, the learner that stacks them.
    ``params`` are what the trial log says of them."""

    names: tuple[str, ...]
    members: tuple
    features: tuple[str, ...]
    meta: object = None
    params: dict = field(default_factory=dict)

    def shortened(self, share: float) -> Candidate:
        return replace(self, members=tuple(m.shortened(share) for m in self.members), meta=self.meta and self.meta.shortened(share))


def fold_rows(task: Task, folded: DataFrame, folds: list[int]) -> tuple[DataFrame, list[str]]:
    """All rows once for each fold, encoded by what the fold's other rows taught: ``fold``, ``held`` (the fold's own
    rows), features ``x`` and class shares ``y``. Beside it, the raw feature behind each number in ``x``."""
    def encoded(fold: int) -> tuple[DataFrame, list[str]]:
        prep = fit_feature_prep(folded.where(F.col("_fold") != fold), task.numeric, task.categorical, nominal=task.nominal)
        return folded.select(F.lit(fold).alias("fold"), (F.col("_fold") == fold).alias("held"), F.array(*prep.expressions()).alias("x"),
                             class_shares(task).alias("y")), [*prep.numeric, *prep.categorical, *prep.numeric]
    found = L.run_parallel([lambda f=f: encoded(f) for f in folds])
    rows = _union([rows for rows, _ in found]).where("y is not null").withColumn("place", F.xxhash64("x", "y"))
    return keep(rows), found[0][1]


def score_candidates(task: Task, rows: DataFrame, columns: list[str], candidates: dict[int, Candidate]) -> DataFrame:
    """Class shares that each candidate gives the held rows of every fold of :func:`fold_rows`: ``trial``, ``fold``, ``y``,
    ``proba`` and, where a fit failed, its ``error`` alone. A stack's meta layer learns from the other folds' held rows."""
    numbers, folds = sorted(candidates), sorted(r[0] for r in rows.select("fold").distinct().collect())
    uses = {n: np.flatnonzero(np.isin(columns, c.features)) for n, c in candidates.items()}
    named = np.isin(columns, task.categorical if task.nominal else [])
    nominal = {n: tuple(np.flatnonzero(named[use]).tolist()) for n, use in uses.items()}
    share = L.drawn_share(rows.where(F.col("fold") == folds[0]))
    names = ["trial", "fold", "y", "proba", "error"]
    schema = "trial int, fold int, y array<double>, proba array<double>, error string"

    def answer(trial: int, fold, y: np.ndarray, proba: np.ndarray, error: str | None = None) -> pa.Table:
        n, lists = len(y), pa.list_(pa.float64())
        return pa.table([pa.array([trial] * n, pa.int32()), pa.array(np.broadcast_to(fold, n), pa.int32()), pa.array(list(y), lists),
                         pa.array(list(proba), lists), pa.array([error] * n, pa.string())], names=names)

    def fit(number: int, table: pa.Table) -> pa.Table:
        trial, fold = numbers[number // len(folds)], folds[number % len(folds)]
        x, y, held = L._rows_of(table.column("x"))[:, uses[trial]], L._rows_of(table.column("y")), table.column("held").to_numpy(zero_copy_only=False)
        try:
            found = [m.learn(x[~held], y[~held], nominal[trial]).shares(x[held]) for m in candidates[trial].members]
            return answer(trial, fold, y[held], np.hstack(found))
        except Exception as error:
            return answer(trial, fold, np.zeros((1, 0)), np.zeros((1, 0)), repr(error))
    place = F.array_position(F.array(*map(F.lit, folds)), F.col("fold")) - 1
    fits = (rows.select("*", F.explode(F.array(*[(place + at * len(folds)).cast("int") for at in range(len(numbers))])).alias("fit"))
            .where(F.col("held") | L.drawn(share)))
    scored = cut_lineage(L.in_tasks(fits, len(numbers) * len(folds), fit, schema))
    stacks = [n for n in numbers if len(candidates[n].members) > 1]
    if not stacks:
        return scored

    def stack(number: int, table: pa.Table) -> pa.Table:
        trial, fold = stacks[number], table.column("fold").to_numpy()
        x, y = L._rows_of(table.column("proba")), L._rows_of(table.column("y"))
        out = np.zeros_like(y)
        for f in np.unique(fold):
            out[fold == f] = candidates[trial].meta.learn(x[fold != f], y[fold != f]).shares(x[fold == f])
        return answer(trial, fold, y, out)
    failed = scored.where("error is not null")
    stacked = (scored.where(F.col("trial").isin(stacks)).join(failed.select("trial").distinct(), "trial", "left_anti")
               .withColumn("fit", (F.array_position(F.array(*map(F.lit, stacks)), F.col("trial")) - 1).cast("int"))
               .withColumn("place", F.xxhash64("y", "proba")))
    return cut_lineage(L.in_tasks(stacked, len(stacks), stack, schema)
                       .unionByName(scored.where(~F.col("trial").isin(stacks) | F.col("error").isNotNull())))


def with_truth(task: Task, scored: DataFrame) -> DataFrame:
    """Scored rows with their class shares under the task's own column names."""
    if task.mode == "hard":
        best = F.array_position("y", F.array_max("y")) - 1
        return scored.withColumn(task.label, F.get(F.array(*map(F.lit, task.classes)), best.cast("int")))
    return scored.withColumns({s: F.get("y", F.lit(i)) for i, s in enumerate(task.shares)})


def mean_objectives(task: Task, scored: DataFrame) -> DataFrame:
    """``trial`` and its mean ``objective`` over the folds."""
    return score_rows(task, with_truth(task, scored), ["trial", "fold"]).groupBy("trial").agg(F.avg("objective").alias("objective"))


def cross_validate(task: Task, rows: DataFrame, learner, k: int = 5, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """One learner under stratified k-fold: every row scored out of fold, and the stratum shares
    on both sides of every fold. :func:`fold_objectives` gives the score per fold."""
    folded = keep(fold_column(task, rows, k, seed, "cv"))

    def held(fold: int) -> DataFrame:
        return fit_model(task, folded.where(F.col("_fold") != fold), [learner]).proba(folded.where(F.col("_fold") == fold))
    scored = cut_lineage(_union(L.run_parallel([lambda f=f: held(f) for f in range(1, k + 1)])))
    stratum = F.col(task.label) if task.mode == "hard" else F.coalesce(dominant_class(task.shares).cast("string"), F.lit("none"))
    return scored, stratum_proportions(folded.select(F.col("_fold").alias("fold"), stratum.alias("_stratum")), "_stratum")


def fold_objectives(task: Task, scored: DataFrame) -> DataFrame:
    """Train rows, test rows and objective of each fold."""
    others = F.sum("test_rows").over(Window.partitionBy()) - F.col("test_rows")
    return score_rows(task, scored, ["_fold"]).select(F.col("_fold").alias("fold"), others.alias("train_rows"), "test_rows", "objective")


# ----------------------------------------------------------------------------- search spaces

def _log_uniform(rng: random.Random, lo: float, hi: float) -> float:
    return math.exp(rng.uniform(math.log(lo), math.log(hi)))


# The ranges of each parameter: whole numbers, shares, and rates drawn on a logarithmic scale.
BOOSTING = dict(rounds=(100, 300), learning_rate=(1e-3, 0.1), depth=(4, 10))
FORESTS = dict(trees=(100, 300), depth=(5, 20))
FAMILIES = {
    "boosted": (L.BoostedOneVsRest(), BOOSTING),
    "boosted_balanced": (L.BoostedOneVsRest(balanced=True), BOOSTING),
    "balanced_forest": (L.BalancedForest(), FORESTS),
    "subsampled_forest": (L.SubsampledForest(), {**FORESTS, "row_share": (0.6, 1.0), "column_share": (0.6, 1.0)}),
    "softmax_boost": (L.SoftmaxBoost(), BOOSTING),
    "soft_forest": (L.SoftForest(), FORESTS),
}
FAMILIES_OF = {"hard": ["boosted", "boosted_balanced", "balanced_forest", "subsampled_forest"],
               "soft": ["softmax_boost", "soft_forest", "subsampled_forest"]}
# Learners that may stack the base models; the boosted one is for shares only.
METAS = {"logistic": (L.LogisticMeta(), dict(C=(1e-4, 10.0))),
         "boosted": (L.SoftmaxBoost(), dict(rounds=(50, 200), learning_rate=(1e-3, 0.1), depth=(4, 7)))}


def sample(ranges: dict, rng: random.Random) -> dict:
    """One value for each parameter."""
    return {name: rng.randint(lo, hi) if isinstance(lo, int) else _log_uniform(rng, lo, hi) if name in ("learning_rate", "C") else rng.uniform(lo, hi)
            for name, (lo, hi) in ranges.items()}


def parsed(learner, prefix: str, params: dict):
    """``learner`` with the parameters that ``params`` names, as values or as texts from a trial log."""
    kinds = {f.name: type(getattr(learner, f.name)) for f in fields(learner)}
    return replace(learner, **{name: kinds[name](params[f"{prefix}__{name}"]) for name in kinds if f"{prefix}__{name}" in params})


def candidate(task: Task, names: list[str], features: list[str], params: dict, seed: int) -> Candidate:
    """The candidate that a trial's families, features and parameters describe."""
    members = tuple(replace(parsed(FAMILIES[name][0], name, params), seed=seed) for name in names)
    meta = None
    if len(names) > 1:
        meta = parsed(METAS[params["meta"]][0], "meta", params)
        meta = replace(meta, mode=task.mode) if params["meta"] == "logistic" else replace(meta, seed=seed)
    return Candidate(tuple(names), members, tuple(features), meta, params)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class TrialLog:
    """Trials of one search; appended to ``path`` (when given) as soon as they end."""

    spark: SparkSession
    search: str
    outer_fold: int | None = None
    path: str | None = None
    rows: list = field(default_factory=list)

    def frame(self) -> DataFrame:
        if self.path:
            try:
                logged = self.spark.read.schema(TRIAL_SCHEMA).parquet(self.path)
                return logged.filter((F.col("search") == self.search) & F.col("outer_fold").eqNullSafe(F.lit(self.outer_fold)))
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
        return self.spark.createDataFrame(self.rows, TRIAL_SCHEMA)

    def add(self, ended: list[tuple[int, Candidate, float | None, str]], budget: float, started: dt.datetime) -> None:
        """Log trials as number, candidate, objective and state. ``budget`` is the share of the rounds or trees they had."""
        rows = [(self.search, self.outer_fold, number, list(c.names), len(c.features), {k: str(v) for k, v in {**c.params, "budget": budget}.items()},
                 objective, state, started, _now()) for number, c, objective, state in ended]
        self.rows += rows
        if self.path and rows:
            self.spark.createDataFrame(rows, TRIAL_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def run(self, n_trials: int, propose: Callable[[int], Candidate],
            score: Callable[[dict[int, Candidate]], dict[int, float | str]], maximise: bool) -> DataFrame:
        """Run the trials below ``n_trials`` that aren't logged yet. ``score`` gives each candidate's objective, or
        tells why it has none. All trials are compared with few rounds or trees first; the
        better third goes on to more. Those left behind are logged as PRUNED with their last objective,
        failed ones as FAIL; that all fail is an error."""
        done = {r[0] for r in self.frame().select("trial_number").collect()}
        field_ = {n: propose(n) for n in range(n_trials) if n not in done}
        for budget in BUDGETS if field_ else ():
            started = _now()
            scores = score({n: c.shortened(budget) for n, c in field_.items()})
            failed = {n: why for n in field_ if not isinstance(why := scores.get(n, "no score"), float)}
            ranked = sorted(field_.keys() - failed.keys(), key=lambda n: (-scores[n] if maximise else scores[n], n))
            going = len(ranked) if budget == 1 else math.ceil(KEPT * len(ranked))
            ended = [(n, field_[n], scores[n], "COMPLETE") for n in ranked] if budget == 1 else [
                (n, field_[n], scores[n], "PRUNED") for n in ranked[going:]]
            self.add(ended + [(n, replace(field_[n], params={**field_[n].params, "error": why}), None, "FAIL") for n, why in failed.items()], budget, started)
            field_ = {n: field_[n] for n in ranked[:going]}
        trials = self.frame()
        if trials.filter("state = 'COMPLETE'").isEmpty():
            errors = [r[0] for r in trials.select(F.col("params")["error"]).limit(1).collect()]
            raise RuntimeError(f"no trial of {self.search} succeeded: {errors}")
        return trials


def best_of(trials: DataFrame, maximise: bool) -> dict | None:
    """The best COMPLETE trial (ties to the lowest trial number) as a dict."""
    ok = trials.filter((F.col("state") == "COMPLETE") & F.col("objective").isNotNull())
    order = [F.col("objective").desc() if maximise else F.col("objective").asc(), F.col("trial_number").asc()]
    row = ok.orderBy(*order).limit(1).collect()
    return row[0].asDict() if row else None


def _scores(scored: DataFrame, objectives: DataFrame) -> dict[int, float | str]:
    """The objective of each trial, or the error of one that failed."""
    errors = {r["trial"]: r["error"] for r in scored.where("error is not null").groupBy("trial").agg(F.min("error").alias("error")).collect()}
    return {r["trial"]: r["objective"] for r in objectives.collect()} | errors


# ----------------------------------------------------------------------------- hold-out tuning

def holdout_rows(task: Task, train: DataFrame, valid: DataFrame) -> tuple[DataFrame, list[str]]:
    """Train and valid rows as the one fold of :func:`fold_rows`."""
    return fold_rows(task, train.withColumn("_fold", F.lit(0)).unionByName(valid.withColumn("_fold", F.lit(1))), [1])


def holdout_tune(task: Task, encoded: tuple[DataFrame, list[str]], family: str, n_trials: int = 20, seed: int = 42,
                 log_path: str | None = None) -> DataFrame:
    """Tune one family on the fixed split of :func:`holdout_rows`: minimise soft log loss (soft) or
    1 - accuracy (hard). Returns the trial log."""
    (rows, columns), features = encoded, task.numeric + task.categorical

    def propose(number: int) -> Candidate:
        drawn = sample(FAMILIES[family][1], random.Random(f"{seed}:{family}:{number}"))
        return candidate(task, [family], features, {f"{family}__{k}": v for k, v in drawn.items()}, seed)

    def score(candidates: dict[int, Candidate]) -> dict[int, float | str]:
        scored = score_candidates(task, rows, columns, candidates)
        right = (prediction_expr(task.classes) == F.col(task.label)).cast("double") if task.mode == "hard" else None
        fine = scored.where("error is null")
        return _scores(scored, mean_objectives(task, fine) if right is None else
                       with_truth(task, fine).groupBy("trial").agg((1 - F.avg(right)).alias("objective")))
    return TrialLog(rows.sparkSession, f"holdout:{family}", None, log_path).run(n_trials, propose, score, maximise=False)


# ----------------------------------------------------------------------------- joint search

def propose(task: Task, ranking: list[str], rng: random.Random, seed: int) -> Candidate:
    """One joint candidate: the first n features of the ranking (5 to all), any base models but none,
    their parameters and, for several, the learner that stacks them with its own."""
    n_features = rng.randint(min(5, len(ranking)), len(ranking))
    families = FAMILIES_OF[task.mode]
    picked = rng.randrange(1, 1 << len(families))
    names = [name for i, name in enumerate(families) if picked >> i & 1]
    params = {f"{name}__{k}": v for name in names for k, v in sample(FAMILIES[name][1], rng).items()}
    if len(names) > 1:
        params["meta"] = "logistic" if task.mode == "hard" else rng.choice(list(METAS))
        params |= {f"meta__{k}": v for k, v in sample(METAS[params["meta"]][1], rng).items()}
        if task.mode == "hard":
            params["meta__penalty"] = rng.choice(["l1", "l2"])
    return candidate(task, names, ranking[:n_features], params, seed)


def restrict(task: Task, features: list[str]) -> Task:
    keep = set(features)
    return Task(task.mode, task.key, task.classes, [f for f in task.numeric if f in keep],
                [f for f in task.categorical if f in keep], task.label, task.shares)


def joint_search(task: Task, rows: DataFrame, ranking: list[str], n_trials: int = 20, k: int = 5, seed: int = 42,
                 outer_fold: int | None = None, log_path: str | None = None) -> tuple[DataFrame, dict]:
    """Search feature count, base models, their parameters and the meta-learner; each candidate
    is scored by cross-validation on the same folds. ``ranking`` lists the features, the most
    useful first. Returns the trial log and the best trial."""
    encoded, columns = fold_rows(task, keep(fold_column(task, rows, k, seed, "cv")), list(range(1, k + 1)))

    def score(candidates: dict[int, Candidate]) -> dict[int, float | str]:
        scored = score_candidates(task, encoded, columns, candidates)
        return _scores(scored, mean_objectives(task, scored.where("error is null")))
    trials = TrialLog(rows.sparkSession, "joint", outer_fold, log_path).run(
        n_trials, lambda number: propose(task, ranking, random.Random(f"{seed}:joint:{outer_fold}:{number}"), seed), score, objective_direction(task))
    return trials, best_of(trials, objective_direction(task))


def fit_best(task: Task, train: DataFrame, best: dict, ranking: list[str], k: int, seed: int):
    """The candidate of a logged trial, fitted on all of ``train`` with its full rounds and trees."""
    found = candidate(task, best["models"], ranking[:best["n_features"]], best["params"], seed)
    return fit_model(restrict(task, found.features), train, list(found.members), found.meta, k=k, seed=seed)


def nested_cv(task: Task, rows: DataFrame, rank: Callable[[DataFrame, int], list[str]], outer_k: int = 5, n_trials: int = 20,
              inner_k: int = 5, seed: int = 42, group: str = "country", log_path: str | None = None) -> dict[str, DataFrame]:
    """For each outer fold: joint search on the other folds, refit the best candidate, score
    the held-out fold. ``rank(train, fold)`` gives the ranked features of a fold. The outer folds run side by side, each
    with a trial log of its own below ``log_path``. Returns named tables: per-fold, per-group metrics;
    fold summaries; stratum proportions; chosen features; all trials."""
    folded = keep(fold_column(task, rows, outer_k, seed, "outer"))

    def one(fold: int) -> tuple[DataFrame, DataFrame, DataFrame, list[tuple]]:
        train = keep(folded.filter(F.col("_fold") != fold).drop("_fold"))
        ranking = rank(train, fold)
        trials, best = joint_search(task, train, ranking, n_trials, inner_k, seed, fold, log_path and f"{log_path}/{fold}")
        model = fit_best(task, train, best, ranking, inner_k, seed)
        scored = cut_lineage(model.proba(folded.filter(F.col("_fold") == fold)).withColumn("fold", F.lit(fold)))
        summary = score_rows(task, scored, ["fold"]).withColumn("train_rows", F.lit(train.count()))
        return _fold_metrics(task, scored, group), summary, trials, [(fold, i + 1, name) for i, name in enumerate(ranking[:best["n_features"]])]
    metrics, summaries, trials, features = zip(*L.run_parallel([lambda f=f: one(f) for f in range(1, outer_k + 1)]))
    props = stratum_proportions(folded.withColumnRenamed("_fold", "fold"), task.label if task.mode == "hard" else group)
    return {"fold_metrics": _union(metrics), "fold_summary": _union(summaries), "trials": _union(trials),
            "fold_features": rows.sparkSession.createDataFrame(sum(features, []), "fold int, rank int, feature string"),
            "stratum_proportions": props}


def _fold_metrics(task: Task, scored: DataFrame, group: str) -> DataFrame:
    if task.mode == "hard":
        pred = scored.withColumn("_pred", prediction_expr(task.classes))
        return M.metrics_by_group(pred, ["fold"], group, task.label, "_pred")
    probs = [f"_q{i}" for i in range(task.k)]
    expanded = scored.withColumns({p: F.get(F.col(L.PROBA), i) for i, p in enumerate(probs)})
    return M.results_table(expanded, ["fold"], group, task.shares, probs)


def _union(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, frames)
