"""Jobs that save, load and apply models of cohort shares together with their preparation."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.models import learners as L
from cohortlens.models.persona import Task, fit_persona, fit_stack, load_model, out_of_fold, save_model
from cohortlens.operators.prepare import CohortPrep, fit_cohort_prep
from cohortlens.operators.snapshot import COHORT_KEY, distinct_by, require_features
from cohortlens.plans import modeling as MD
from cohortlens.session import job_dir, keep, read_written, released
from cohortlens.sources.tables import load, write_table

SEED = 42
CLASSES = 3


def save_preparation(spark: SparkSession, prep: CohortPrep, path: str) -> None:
    L.write_meta(spark, f"{path}/preparation", asdict(prep))


def save_cohort_model(spark: SparkSession, prep: CohortPrep, model, path: str) -> str:
    """Store a model of shares with the preparation that its inputs need."""
    save_preparation(spark, prep, path)
    return save_model(spark, model, f"{path}/model")


def load_cohort_model(spark: SparkSession, path: str, classes: int = CLASSES):
    """The preparation and model stored under ``path``. A model without ``classes`` classes is refused."""
    found = L.read_meta(spark, f"{path}/preparation")
    prep = CohortPrep(**{**found, "sources": [tuple(s) for s in found["sources"]]})
    model = load_model(spark, f"{path}/model")
    if len(model.task.classes) != classes:
        raise ValueError(f"expected a model of {classes} classes, got {len(model.task.classes)}")
    return prep, model


def score_cohorts(spark: SparkSession, path: str, cohorts: DataFrame) -> DataFrame:
    """Raw cohorts scored with what is stored under ``path``: the prepared columns and ``p_1`` to ``p_3``. Specialties,
    territories and shares that the training cohorts lack are no obstacle; an absent feature is an error."""
    prep, model = load_cohort_model(spark, path)
    require_features(cohorts.columns, [source for source, _ in prep.sources])
    scored = model.proba(prep.transform(cohorts))
    return scored.withColumns({p: F.get(L.PROBA, F.lit(i)) for i, p in enumerate(MD.PROBS)})


def _fitted(spark: SparkSession, raw: DataFrame, path: str, target: str = "adoption") -> str:
    """Fit softmax boosting on the raw cohorts that have shares, and save it under ``path``."""
    prep = fit_cohort_prep(raw, target)
    task, rows = MD.cohort_task(prep), prep.transform(raw)
    save_cohort_model(spark, prep, fit_persona(task, rows, MD.softmax_boost()), path)
    return path


@released
def score_cohort_population(spark: SparkSession, base_dir: str, target: str = "adoption", model_path: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Score every cohort with a saved model of shares (fitted here on the cohorts with known shares when
    no path is given); written as the scored table."""
    raw = keep(distinct_by(load(spark, base_dir, "cohort_survey"), COHORT_KEY))
    model_path = model_path or _fitted(spark, raw, job_dir(spark, "cohort_model"), target)
    path = out_dir or job_dir(spark, "cohort_scores")
    write_table(score_cohorts(spark, model_path, raw).select("cohort_id", "country", *MD.PROBS), path)
    return read_written(spark, path)


@released
def score_new_cohorts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest panel wave's cohorts, scored with a model saved from the earlier waves, beside the shares
    surveyed since. Writes the model and the scored table."""
    raw = keep(distinct_by(load(spark, base_dir, "cohort_survey"), COHORT_KEY))
    newest = raw.agg(F.max("panel_wave")).first()[0]
    path = out_dir or job_dir(spark, "new_cohorts")
    _fitted(spark, raw.where(F.col("panel_wave") < newest), f"{path}/saved")
    scored = score_cohorts(spark, f"{path}/saved", raw.where(F.col("panel_wave") == newest))
    shares = load_cohort_model(spark, f"{path}/saved")[0].share_columns
    write_table(scored.select(F.col("specialty_cdv2").alias("specialty"), "country",
                              *[F.col(s).cast("double").alias(f"share_{i + 1}") for i, s in enumerate(shares)], *MD.PROBS), f"{path}/scores")
    return read_written(spark, f"{path}/scores")


def cohort_members() -> list:
    """The base models of a stack of shares."""
    return [MD.softmax_boost(), L.SoftForest(seed=SEED, **MD.FOREST)]


def boosted_meta() -> L.SoftmaxBoost:
    return L.SoftmaxBoost(rounds=50, learning_rate=0.05, depth=2, seed=SEED)


def fit_cohort_stack(task: Task, rows: DataFrame):
    """Boosted and forest models of shares under a boosted last layer that sees their out-of-fold shares only."""
    return fit_stack(task, rows, cohort_members(), boosted_meta(), k=3, seed=SEED)


@released
def stacked_cohorts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cohort shares from a stack with a boosted last layer, every cohort scored by a stack fitted without
    its fold. The stack fitted on all cohorts is saved with its preparation."""
    task, prep, rows = MD.cohort_training(spark, base_dir)
    known = keep(rows.dropna(subset=task.shares))
    save_cohort_model(spark, prep, fit_cohort_stack(task, known), out_dir or job_dir(spark, "cohort_stack"))
    scored = out_of_fold(task, known, lambda train: [fit_cohort_stack(task, train)], 5, SEED, "crossfit")
    return scored.select(F.col("specialty_cdv2").alias("specialty"), "country", *[F.get(L.PROBA, F.lit(i)).alias(p) for i, p in enumerate(MD.PROBS)])
