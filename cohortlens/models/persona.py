"""Persona models: preprocessing plus a learner, stacks of them, out-of-fold scoring and
persistence.

A :class:`Task` names the mode (``hard``: one label per HCP; ``soft``: K shares per
cohort), the id, the classes and the raw features. :func:`fit_personas` fits preprocessing
and any number of learners at once; :func:`fit_stack` fits base models, learns a meta layer on their
out-of-fold probabilities, and refits the bases on all rows. Every fitted model scores a
DataFrame by appending a probability array and a class name, as a narrow projection that
never looks at other rows, so a population of any size is scored without a shuffle.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.models import learners as L
from cohortlens.models.features import FEATURES, TARGET, FeaturePrep, fit_feature_prep
from cohortlens.operators.prepare import dominant_class
from cohortlens.operators.split import stratified_folds
from cohortlens.session import cut_lineage, keep

PREDICTION = "prediction"


@dataclass
class Task:
    mode: str
    key: str
    classes: list[str]
    numeric: list[str]
    categorical: list[str]
    label: str | None = None
    shares: list[str] = field(default_factory=list)

    @property
    def k(self) -> int:
        return len(self.classes)

    @property
    def nominal(self) -> bool:
        """Cohorts have a category of their own for every territory, so these aren't put into an order."""
        return self.mode == "soft"


def prediction_expr(classes: list[str], proba: str = L.PROBA) -> Column:
    """Class name of the largest probability (the first wins ties)."""
    arr = F.col(proba)
    idx = F.array_position(arr, F.array_max(arr)) - 1
    return F.get(F.array(*[F.lit(c) for c in classes]), idx.cast("int"))


def class_shares(task: Task) -> Column:
    """One share per class; null for a row without a class of the task or with a null share."""
    if task.mode == "hard":
        return F.when(F.col(task.label).isin(task.classes), F.array(*[(F.col(task.label) == c).cast("double") for c in task.classes]))
    shares = [F.col(s).cast("double") for s in task.shares]
    return F.when(F.greatest(*[s.isNull().cast("int") for s in shares]) == 0, F.array(*shares))


def training_rows(task: Task, df: DataFrame, features: Column) -> DataFrame:
    """What learners are fitted on: the features and class shares of the rows that have a class."""
    return df.select(features.alias(FEATURES), class_shares(task).alias(TARGET)).where(F.col(TARGET).isNotNull())


@dataclass
class PersonaModel:
    """Fitted preprocessing and learner for one task."""

    task: Task
    prep: FeaturePrep
    fitted: object

    def proba(self, df: DataFrame, out: str = L.PROBA) -> DataFrame:
        """``df`` with ``out``: K class probabilities."""
        missing = [c for c in self.prep.numeric + self.prep.categorical if c not in df.columns]
        if missing:
            raise ValueError(f"table lacks model features: {missing}")
        scored = self.fitted.proba(df.withColumn(FEATURES, self.prep.vector()))
        scored = scored.drop(FEATURES)
        return scored.withColumnRenamed(L.PROBA, out) if out != L.PROBA else scored

    def score(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        keep = keep or [self.task.key]
        scored = self.proba(df)
        return scored.select(*keep, L.PROBA, prediction_expr(self.task.classes).alias(PREDICTION))

    def save(self, spark: SparkSession, path: str) -> None:
        self.fitted.save(spark, f"{path}/model")
        L.write_meta(spark, path, {"kind": "PersonaModel", "task": asdict(self.task), "prep": self.prep.to_json()})


def fit_personas(task: Task, df: DataFrame, learners: list) -> list[PersonaModel]:
    """Fit preprocessing on ``df`` once and then all learners on the encoded rows, side by side."""
    nominal = task.nominal and all(getattr(learner, "takes_names", False) for learner in learners)
    prep = fit_feature_prep(df, task.numeric, task.categorical, flags=True, nominal=nominal)
    data = training_rows(task, df, prep.vector()).persist()
    try:
        return [PersonaModel(task, prep, fitted) for fitted in L.fit_all(data, learners, prep.nominal_places)]
    finally:
        data.unpersist()


def fit_persona(task: Task, df: DataFrame, learner) -> PersonaModel:
    return fit_personas(task, df, [learner])[0]


# ----------------------------------------------------------------------------- out-of-fold and stacking

def fold_column(task: Task, df: DataFrame, k: int, seed: int, purpose: str) -> DataFrame:
    """Stratified fold 1..k per row: balanced on the label (hard) or on the dominant share
    (soft). Folds are assigned per row before any class expansion, so no row's copies are
    on both sides of a fold."""
    if task.mode == "hard":
        strat = F.col(task.label)
    else:
        strat = F.coalesce(dominant_class(task.shares).cast("string"), F.lit("none"))
    tagged = df.withColumn("_strat", strat)
    return stratified_folds(tagged, task.key, "_strat", k, seed, purpose, out="_fold").drop("_strat")


def out_of_fold(task: Task, df: DataFrame, make_models, k: int = 5, seed: int = 42, purpose: str = "oof",
                outs: list[str] | None = None) -> DataFrame:
    """Each row scored by models fitted without its fold. ``make_models(train)`` returns
    the fitted models for one fold; their probabilities land in ``outs`` (default ``proba``).
    Returns ``df`` plus the probability columns and ``_fold``."""
    folded = keep(fold_column(task, df, k, seed, purpose))
    outs = outs or [L.PROBA]

    def one(i: int) -> DataFrame:
        models = make_models(folded.filter(F.col("_fold") != i).drop("_fold"))
        held = folded.filter(F.col("_fold") == i)
        for m, o in zip(models, outs):
            held = m.proba(held, o)
        return held
    parts = L.run_parallel([lambda i=i: one(i) for i in range(1, k + 1)])
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    # Written once to the shared folder: later steps (meta layer, reports) read the scored
    # rows instead of re-running k model chains, and their plans stay small.
    return cut_lineage(result)


@dataclass
class StackedModel:
    """Base models whose probabilities feed a meta layer."""

    task: Task
    bases: list
    meta: object

    def proba(self, df: DataFrame, out: str = L.PROBA) -> DataFrame:
        level = sum(c.startswith("_base") for c in df.columns)  # a nested stack keeps its parent's columns
        names = [f"_base{level + i}" for i in range(len(self.bases))]
        scored = df
        for b, n in zip(self.bases, names):
            scored = b.proba(scored, n)
        scored = scored.withColumn(FEATURES, array_to_vector(F.concat(*[F.col(n) for n in names])))
        result = self.meta.proba(scored).drop(FEATURES, *names)
        return result.withColumnRenamed(L.PROBA, out) if out != L.PROBA else result

    def score(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        keep = keep or [self.task.key]
        return self.proba(df).select(*keep, L.PROBA, prediction_expr(self.task.classes).alias(PREDICTION))

    def save(self, spark: SparkSession, path: str) -> None:
        for i, b in enumerate(self.bases):
            b.save(spark, f"{path}/base_{i}")
        self.meta.save(spark, f"{path}/meta_model")
        L.write_meta(spark, path, {"kind": "StackedModel", "task": asdict(self.task), "n": len(self.bases)})


@dataclass(frozen=True)
class InnerStack:
    """A stack as the member of another one."""

    members: tuple
    meta: object = L.LogisticMeta()
    folds: int = 2


def fit_members(task: Task, df: DataFrame, members: list, seed: int) -> list:
    """Fit all members on ``df``: the learners among them in one job, then each inner stack."""
    learners = [m for m in members if not isinstance(m, InnerStack)]
    plain = iter(fit_personas(task, df, learners) if learners else [])
    return [fit_stack(task, df, list(m.members), m.meta, m.folds, seed + 1) if isinstance(m, InnerStack) else next(plain) for m in members]


def fit_stack(task: Task, df: DataFrame, members: list, meta, k: int = 5, seed: int = 42) -> StackedModel:
    """Fit a stack: out-of-fold base probabilities (folds assigned by row), a meta layer on them alone
    (no raw features), then the bases refitted on all rows."""
    if not members:
        raise ValueError("a stack needs at least one base model")
    outs = [f"_oof{i}" for i in range(len(members))]
    oof = out_of_fold(task, df, lambda train: fit_members(task, train, members, seed), k, seed, "stack", outs)
    top = L.fit_all(training_rows(task, oof, array_to_vector(F.concat(*outs))), [meta])[0]
    return StackedModel(task, fit_members(task, df, members, seed), top)


def fit_model(task: Task, df: DataFrame, members: list, meta=None, k: int = 5, seed: int = 42):
    """The chosen model set: none is an error, one is used alone, several are stacked."""
    if not members:
        raise ValueError("no model chosen")
    if len(members) == 1:
        return fit_members(task, df, members, seed)[0]
    return fit_stack(task, df, members, meta or L.LogisticMeta(mode=task.mode), k, seed)


# ----------------------------------------------------------------------------- persistence

def save_model(spark: SparkSession, model, path: str) -> str:
    model.save(spark, path)
    return path


def load_model(spark: SparkSession, path: str):
    return L.load_fitted(spark, path)


def load_composite(spark: SparkSession, path: str, meta: dict):
    task = Task(**meta["task"])
    if meta["kind"] == "PersonaModel":
        return PersonaModel(task, FeaturePrep.from_json(meta["prep"]), L.load_fitted(spark, f"{path}/model"))
    if meta["kind"] == "StackedModel":
        bases = [L.load_fitted(spark, f"{path}/base_{i}") for i in range(meta["n"])]
        return StackedModel(task, bases, L.load_fitted(spark, f"{path}/meta_model"))
    raise ValueError(f"unknown model kind {meta['kind']!r}")
