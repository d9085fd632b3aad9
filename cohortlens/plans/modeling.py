"""Model jobs on the labelled survey and the cohort survey: cross-fitted learners, stacks,
the final fit, scoring of the population and model round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml.functions import array_to_vector

from cohortlens.models import learners as L
from cohortlens.models.features import FEATURES
from cohortlens.models.persona import (PREDICTION, InnerStack, Task, fit_model, fit_persona, fit_personas, fit_stack, load_model,
                                       out_of_fold, prediction_expr, save_model, training_rows)
from cohortlens.operators.encode import vocabulary
from cohortlens.operators.prepare import COHORT_CLASS_NAMES, COHORT_ID_COLUMNS, CohortPrep, fit_cohort_prep
from cohortlens.operators.snapshot import (COHORT_KEY, distinct_by, population_snapshot, require_features, survey_rows,
                                           to_training_names)
from cohortlens.operators.split import stratified_split, stratum_key
from cohortlens.session import job_dir, keep, read_written, released
from cohortlens.sources.tables import CATEGORICAL_FEATURES, NUMERIC_FEATURES, as_stored, load, write_table

DEFAULT_TARGET = "adoption_profile"
SEED = 42
PROBS = ["p_1", "p_2", "p_3"]

# Model presets used by the jobs.
BOOSTED = dict(rounds=60, learning_rate=0.05, depth=3)
FOREST = dict(trees=100, depth=6)


def boosted(balanced: bool = False, seed: int = SEED) -> L.BoostedOneVsRest:
    return L.BoostedOneVsRest(balanced=balanced, seed=seed, **BOOSTED)


def balanced_forest(seed: int = SEED) -> L.BalancedForest:
    return L.BalancedForest(seed=seed, **FOREST)


def subsampled_forest(seed: int = SEED) -> L.SubsampledForest:
    return L.SubsampledForest(row_share=0.8, column_share=0.8, seed=seed, **FOREST)


def softmax_boost(seed: int = SEED) -> L.SoftmaxBoost:
    return L.SoftmaxBoost(seed=seed, **BOOSTED)


# ----------------------------------------------------------------------------- tasks

def survey_task(v: DataFrame, target: str = DEFAULT_TARGET) -> Task:
    return Task("hard", "hcp_id", vocabulary(v, target), list(NUMERIC_FEATURES), list(CATEGORICAL_FEATURES),
                label=target)


def training_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey_rows(load(spark, base_dir, "hcp_survey"))


def cohort_task(prep: CohortPrep) -> Task:
    return Task("soft", "cohort_id", COHORT_CLASS_NAMES[prep.target], prep.features, COHORT_ID_COLUMNS, shares=prep.share_columns)


def cohort_training(spark: SparkSession, base_dir: str, target: str = "adoption",
                    min_obs: int = 10) -> tuple[Task, CohortPrep, DataFrame]:
    """Prepared cohorts (one row per specialty and territory) and their task."""
    raw = distinct_by(load(spark, base_dir, "cohort_survey"), COHORT_KEY)
    prep = fit_cohort_prep(raw, target, min_obs)
    return cohort_task(prep), prep, prep.transform(raw)


def with_probs(df: DataFrame, keep: list[str], classes: list[str]) -> DataFrame:
    return df.select(*keep, prediction_expr(classes).alias(PREDICTION),
                     *[F.get(F.col(L.PROBA), i).alias(f"p_{i + 1}") for i in range(len(classes))])


def cross_fitted(task: Task, rows: DataFrame, learner_fn, k: int = 5, seed: int = SEED) -> DataFrame:
    """Every row scored by a model (preprocessing included) fitted without its fold."""
    return out_of_fold(task, rows, lambda train: [fit_persona(task, train, learner_fn())], k, seed, "crossfit")


def _survey_crossfit(spark, base_dir, learner_fn, target=DEFAULT_TARGET) -> DataFrame:
    v = keep(training_survey(spark, base_dir))
    task = survey_task(v, target)
    return with_probs(cross_fitted(task, v, learner_fn), ["hcp_id"], task.classes)


@released
def boosted_ovr(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-vs-all boosted trees; every HCP scored out of fold (5-fold cross-fitting)."""
    return _survey_crossfit(spark, base_dir, lambda: boosted(False))


@released
def boosted_ovr_balanced(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-vs-all boosted trees with class-balancing weights, cross-fitted."""
    return _survey_crossfit(spark, base_dir, lambda: boosted(True))


@released
def balanced_forest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """A forest with one class-balanced bootstrap per tree and missing flags, cross-fitted."""
    return _survey_crossfit(spark, base_dir, balanced_forest)


@released
def subsampled_forest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest with row and column subsampling, cross-fitted."""
    return _survey_crossfit(spark, base_dir, subsampled_forest)


@released
def out_of_fold_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold probabilities of the boosted base model (encoders fitted per fold)."""
    return _survey_crossfit(spark, base_dir, lambda: boosted(False))


def _cohort_crossfit(spark, base_dir, learner_fn) -> DataFrame:
    task, _, rows = cohort_training(spark, base_dir)
    complete = keep(rows.filter(F.greatest(*[F.col(s).isNull().cast("int") for s in task.shares]) == 0))
    scored = cross_fitted(task, complete, learner_fn)
    return scored.select("cohort_id", *[F.get(F.col(L.PROBA), i).alias(p) for i, p in enumerate(PROBS)])


@released
def boosted_softmax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Softmax boosting of the soft log loss on cohort shares, cross-fitted."""
    return _cohort_crossfit(spark, base_dir, softmax_boost)


@released
def soft_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest on class-expanded, share-weighted cohort rows, cross-fitted (folds assigned
    before expansion)."""
    return _cohort_crossfit(spark, base_dir, lambda: L.SoftForest(seed=SEED, **FOREST))


# ----------------------------------------------------------------------------- stacks

def default_members() -> list:
    return [boosted(False), boosted(True), balanced_forest()]


@released
def stacked_ensemble(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stack of boosted, balanced-boosted and balanced-forest bases under a balanced
    logistic meta layer; saved, then every HCP scored with the bases refitted on all rows."""
    v = keep(training_survey(spark, base_dir))
    task = survey_task(v)
    model = fit_stack(task, v, default_members(), L.LogisticMeta(C=1.0), k=5, seed=SEED)
    save_model(spark, model, out_dir or job_dir(spark, "stacked_ensemble"))
    return with_probs(model.proba(v), ["hcp_id"], task.classes)


@released
def meta_learner(spark: SparkSession, base_dir: str) -> DataFrame:
    """The meta layer alone: an L1 logistic regression on the out-of-fold probabilities of
    the forest bases, applied to those out-of-fold inputs."""
    v = keep(training_survey(spark, base_dir))
    task = survey_task(v)
    members = [balanced_forest(), subsampled_forest()]
    outs = ["_oof0", "_oof1"]
    oof = out_of_fold(task, v, lambda train: fit_personas(task, train, members), 5, SEED, "stack", outs)
    inputs = array_to_vector(F.concat(*outs))
    meta = L.fit_all(training_rows(task, oof, inputs), [L.LogisticMeta(C=0.5, penalty="l1")])[0]
    return with_probs(meta.proba(oof.withColumn(FEATURES, inputs)), ["hcp_id"], task.classes)


@released
def two_level_stack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forests stacked first (C = 1, 2 folds); that stack and the boosted
    members feed the final meta layer. The scored structure is the one shipped."""
    v = keep(training_survey(spark, base_dir))
    task = survey_task(v)
    inner = InnerStack((balanced_forest(), subsampled_forest()), L.LogisticMeta(C=1.0), folds=2)
    model = fit_stack(task, v, [inner, boosted(False), boosted(True)], L.LogisticMeta(C=1.0), k=5, seed=SEED)
    return with_probs(model.proba(v), ["hcp_id"], task.classes)


@released
def fit_final(spark: SparkSession, base_dir: str, members: list | None = None, out_dir: str | None = None) -> DataFrame:
    """Preprocessing plus the chosen model set fitted on all training HCPs (one model alone,
    several stacked, none an error); saved, and the training HCPs scored."""
    v = keep(training_survey(spark, base_dir))
    task = survey_task(v)
    chosen = [boosted(True), balanced_forest()] if members is None else members
    model = fit_model(task, v, chosen)
    save_model(spark, model, out_dir or job_dir(spark, "final_model"))
    return with_probs(model.proba(v), ["hcp_id"], task.classes)


# ----------------------------------------------------------------------------- scoring and round trips

def population(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The population snapshot, limited to ``hcp_id`` and ``columns`` when given."""
    return population_snapshot(load(spark, base_dir, "hcp_population"), columns)


def model_inputs(model) -> list[str] | None:
    """The raw columns a fitted model reads (``None`` when unknown: read them all)."""
    prep = getattr(model, "prep", None)
    if prep is not None:
        return list(prep.numeric) + list(prep.categorical)
    bases = getattr(model, "bases", None)
    if bases:
        cols = [model_inputs(b) for b in bases]
        if all(c is not None for c in cols):
            return list(dict.fromkeys(c for cs in cols for c in cs))
    return None


@released
def score_population(spark: SparkSession, base_dir: str, target: str = DEFAULT_TARGET, model_path: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Score the current population snapshot with a saved hard-mode model (fitted here on
    the survey when no model path is given); written as the scored table."""
    if model_path is None:
        v = keep(training_survey(spark, base_dir))
        model_path = save_model(spark, fit_persona(survey_task(v, target), v, subsampled_forest()),
                                job_dir(spark, "population_model"))
    model = load_model(spark, model_path)
    require_features(to_training_names(as_stored(spark, base_dir, "hcp_population")).columns, model_inputs(model) or [])
    scored = model.score(population(spark, base_dir, model_inputs(model)), ["hcp_id"]).select("hcp_id", PREDICTION)
    path = out_dir or job_dir(spark, "population_scores")
    write_table(scored, path)
    return read_written(spark, path)


def persona_counts(scored: DataFrame, classes: list[str]) -> DataFrame:
    """HCPs and percent per country and class, zeros included; country ``All`` covers every HCP,
    those without a country too."""
    per_country = keep(scored.groupBy("country").agg(
        *[F.count_if(F.col(PREDICTION) == c).alias(f"n{i}") for i, c in enumerate(classes)]))
    names = [f"n{i}" for i in range(len(classes))]
    overall = per_country.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    rows = per_country.filter(F.col("country").isNotNull()).unionByName(overall.withColumn("country", F.lit("All")))
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    labels = F.array(*[F.struct(F.lit(c).alias("label"), F.col(n).alias("hcp_count")) for c, n in zip(classes, names)])
    return (rows.select("country", total.alias("total"), F.inline(labels))
                .select("country", "label", "hcp_count", F.try_divide(100.0 * F.col("hcp_count"), F.col("total")).alias("percent")))


@released
def population_persona_report(spark: SparkSession, base_dir: str, target: str = DEFAULT_TARGET,
                              out_dir: str | None = None) -> DataFrame:
    """Persona distributions, overall and per country, of the held-out test HCPs and of the whole
    current population, scored with the model saved for the train side. Writes the model, both
    scored tables and the distributions under ``out_dir``."""
    path = out_dir or job_dir(spark, "persona_report")
    people = training_survey(spark, base_dir).withColumn("stratum", stratum_key(target))
    people = keep(stratified_split(people, "hcp_id", "stratum", 0.2, SEED))
    train = people.filter(F.col("split") == "train")
    save_model(spark, fit_persona(survey_task(train, target), train, subsampled_forest()), f"{path}/model")
    model = load_model(spark, f"{path}/model")
    inputs = model_inputs(model)
    require_features(to_training_names(as_stored(spark, base_dir, "hcp_population")).columns, inputs)
    sources = {"test": people.filter(F.col("split") == "test"),
               "population": population(spark, base_dir, ["country", *inputs])}
    for source, rows in sources.items():
        write_table(model.score(rows, ["hcp_id", "country"]), f"{path}/{source}_scores")
        found = persona_counts(spark.read.parquet(f"{path}/{source}_scores"), model.task.classes)
        write_table(found.select(F.lit(source).alias("source"), "*"), f"{path}/{source}_personas")
    return spark.read.parquet(*[f"{path}/{source}_personas" for source in sources])


@released
def model_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit, save, reload in a new session and rescore the population: both predictions."""
    v = keep(training_survey(spark, base_dir))
    model = fit_persona(survey_task(v), v, subsampled_forest())
    path = save_model(spark, model, out_dir or job_dir(spark, "roundtrip_model"))
    pop = keep(population(spark, base_dir, model_inputs(model)))
    before = model.score(pop, ["hcp_id"]).select("hcp_id", F.col(PREDICTION).alias("prediction_before"),
                                                  F.col(L.PROBA).alias("_pb"))
    fresh = spark.newSession()
    reloaded = load_model(fresh, path)
    after = reloaded.score(pop, ["hcp_id"]).select("hcp_id", F.col(PREDICTION).alias("prediction_after"),
                                                   F.col(L.PROBA).alias("_pa"))
    return before.join(after, "hcp_id").select("hcp_id", "prediction_before", "prediction_after")

