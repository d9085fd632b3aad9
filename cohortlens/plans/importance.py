"""Feature-importance jobs: permutation importance overall and per country, tree
attributions, their summary, the combined ranking and the importance report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.models import learners as L
from cohortlens.models.features import FEATURES
from cohortlens.models.persona import PersonaModel, fit_persona, load_model, prediction_expr, save_model
from cohortlens.models.shap import shap_summary as summarise_shap
from cohortlens.models.shap import shap_values as explain
from cohortlens.operators import importance as I
from cohortlens.operators.encode import index_of
from cohortlens.operators.split import stratified_split, stratum_key
from cohortlens.plans import jobs
from cohortlens.plans import modeling as MD
from cohortlens.session import job_dir, keep, read_written, released
from cohortlens.sources.reports import report_write
from cohortlens.sources.tables import NUMERIC_FEATURES

SEED = 42


def _hard_split(spark: SparkSession, base_dir: str, target: str = MD.DEFAULT_TARGET):
    """Survey rows tagged train/test by the stratified 80/20 split, and the task."""
    v = MD.training_survey(spark, base_dir)
    task = MD.survey_task(v, target)
    tagged = stratified_split(v.withColumn("_stratum", stratum_key(target)), "hcp_id", "_stratum", 0.2, SEED)
    tagged = keep(tagged.drop("_stratum"))
    return task, tagged.filter(F.col("split") == "train").drop("split"), tagged.filter(F.col("split") == "test") \
        .drop("split")


def _hard_model(spark: SparkSession, base_dir: str, model_path: str | None = None):
    """The saved persona model, or a forest fitted here when no path is given, and its split."""
    task, train, test = _hard_split(spark, base_dir)
    model = load_model(spark, model_path) if model_path else fit_persona(task, train, MD.subsampled_forest())
    return task, model, train, test


def _soft_model(spark: SparkSession, base_dir: str):
    task, _, rows = MD.cohort_training(spark, base_dir)
    complete = rows.filter(F.greatest(*[F.col(s).isNull().cast("int") for s in task.shares]) == 0)
    strat = F.coalesce(F.array_position(F.array(*[F.col(s) for s in task.shares]),
                                        F.array_max(F.array(*[F.col(s) for s in task.shares]))).cast("string"),
                       F.lit("none"))
    tagged = stratified_split(complete.withColumn("_stratum", strat), "cohort_id", "_stratum", 0.2, SEED)
    tagged = keep(tagged.drop("_stratum"))
    train = tagged.filter(F.col("split") == "train").drop("split")
    test = tagged.filter(F.col("split") == "test").drop("split")
    model = fit_persona(task, train, L.SoftForest(seed=SEED, **MD.FOREST))
    return task, model, test


def _hard_score_fn(task):
    return lambda scored, keys: I.hard_scores(scored, keys, task.label, task.classes)


def _accuracy_fn(task):
    def score(scored: DataFrame, keys: list[str]) -> DataFrame:
        return I.hard_scores(scored, keys, task.label, task.classes).filter(F.col("metric") == "accuracy")
    return score


@released
def permutation_importance(spark: SparkSession, base_dir: str, repeats: int = 5, model_path: str | None = None) -> DataFrame:
    """Score lost on held-out rows when one feature is shuffled, mean and std over repeats:
    accuracy and geometric-mean F1 for the persona model, negated soft log loss for the
    cohort model."""
    task, model, _, test = _hard_model(spark, base_dir, model_path)
    hard = I.permutation_importance(model, test, "hcp_id", task.numeric + task.categorical, _hard_score_fn(task),
                                    repeats, SEED)
    stask, smodel, stest = _soft_model(spark, base_dir)
    soft = I.permutation_importance(smodel, stest, "cohort_id", stask.numeric + stask.categorical,
                                    lambda s, k: I.soft_scores(s, k, stask.shares), repeats, SEED)
    cols = ["metric", "feature", "importance_mean", "importance_std", "baseline", "repeats"]
    return (hard.select(F.lit("hard").alias("mode"), *cols)
            .unionByName(soft.select(F.lit("soft").alias("mode"), *cols)))


def eligible(rows: DataFrame, group: str, label: str) -> DataFrame:
    """Groups whose labels vary (at least two distinct values)."""
    return rows.groupBy(group).agg(F.count_distinct(label).alias("_n")).filter(F.col("_n") >= 2).select(group)


def group_diagnostics(model: PersonaModel, rows: DataFrame, group: str) -> DataFrame:
    """Per group: baseline accuracy, summed sample std of the numeric features, population
    std of the predicted class index."""
    task = model.task
    scored = model.proba(rows).withColumn("_pred", prediction_expr(task.classes))
    return scored.groupBy(group).agg(
        F.avg(F.coalesce(F.col("_pred") == F.col(task.label), F.lit(False)).cast("double")).alias("baseline_score"),
        I.group_spread(scored, group, NUMERIC_FEATURES).alias("feature_spread"),
        F.stddev_pop(index_of("_pred", task.classes).cast("double")).alias("prediction_spread"))


@released
def permutation_importance_by_group(spark: SparkSession, base_dir: str, repeats: int = 5,
                                    model_path: str | None = None) -> DataFrame:
    """Permutation importance with shuffling and scoring inside each country whose labels
    vary, with the per-country diagnostics."""
    task, model, _, test = _hard_model(spark, base_dir, model_path)
    rows = keep(test.join(eligible(test, "country", task.label), "country", "left_semi"))
    imp = I.permutation_importance(model, rows, "hcp_id", task.numeric + task.categorical, _hard_score_fn(task),
                                   repeats, SEED, group="country")
    diag = group_diagnostics(model, rows, "country")
    return imp.join(diag, "country", "left")


@released
def shap_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tree attributions of the persona forest for every surveyed HCP, feature and class."""
    v = keep(MD.training_survey(spark, base_dir))
    task = MD.survey_task(v)
    model = fit_persona(task, v, MD.subsampled_forest())
    return explain(model, v, "hcp_id")


@released
def shap_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution, per class and over classes."""
    return summarise_shap(shap_values(spark, base_dir))


def attributed(model: PersonaModel, rows: DataFrame) -> DataFrame:
    """Each feature's attribution to each class's margin for rows with a ``split``, beside the margin itself."""
    task = model.task
    classes = F.array(*map(F.lit, task.classes))
    margins = model.fitted.proba(rows.withColumn(FEATURES, model.prep.vector()), "margins").select(task.key, "split", F.posexplode(L.PROBA).alias("class_index", "margin"))
    return explain(model, rows, task.key).join(margins, [task.key, "class_index"]).select(
        F.lit(task.mode).alias("mode"), F.col(task.key).cast("string").alias("id"), "split", F.get(classes, "class_index").alias("class_name"),
        "feature", "value", "base_value", "margin")


@released
def attribution_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Why the boosted models of both modes decide as they do: every feature's attribution for every row and class,
    with the row's split. The models learn from the train rows alone. Writes one table per mode and class."""
    task, people = jobs.survey_splits(spark, base_dir)
    cohort_task, cohorts = jobs.cohort_splits(spark, base_dir)
    path = out_dir or job_dir(spark, "attributions")
    for t, rows, learner in ((task, people, MD.boosted()), (cohort_task, cohorts, MD.softmax_boost())):
        found = attributed(fit_persona(t, rows.where("split = 'train'"), learner), rows)
        found.write.partitionBy("mode", "class_name").mode("append").parquet(path)
    return read_written(spark, path).select("mode", "id", "split", "class_name", "feature", "value", "base_value", "margin")


@released
def combined_importance(spark: SparkSession, base_dir: str, repeats: int = 30) -> DataFrame:
    """Permutation importance (accuracy, 30 repeats, seed 42) on held-out rows beside the
    mean absolute attribution of the same model, ordered by permutation importance."""
    task, model, train, test = _hard_model(spark, base_dir)
    perm = I.permutation_importance(model, test, "hcp_id", task.numeric + task.categorical, _accuracy_fn(task),
                                    repeats, SEED)
    attr = summarise_shap(explain(model, test, "hcp_id")).select("feature", F.col("importance").alias("shap_importance"))
    joined = perm.select("feature", "importance_mean", "importance_std").join(attr, "feature", "left")
    return I.rank_within(joined, [], "importance_mean")


@released
def rank_features(spark: SparkSession, base_dir: str, top_n: int | None = None) -> DataFrame:
    """Features ranked by permutation accuracy loss overall (group 'overall') and within each
    country whose labels vary; optionally only the top ``n`` per group."""
    task, model, _, test = _hard_model(spark, base_dir)
    score = _accuracy_fn(task)
    feats = task.numeric + task.categorical
    overall = I.permutation_importance(model, test, "hcp_id", feats, score, 5, SEED) \
        .select(F.lit(I.ALL_GROUP).alias("group"), "feature", F.col("importance_mean").alias("importance"))
    rows = test.join(eligible(test, "country", task.label), "country", "left_semi")
    per = I.permutation_importance(model, rows, "hcp_id", feats, score, 5, SEED, group="country") \
        .select(F.col("country").alias("group"), "feature", F.col("importance_mean").alias("importance"))
    return I.rank_within(overall.unionByName(per), ["group"], "importance", top_n=top_n)


@released
def importance_report(spark: SparkSession, base_dir: str, model_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Overall and per-country permutation importance of the saved persona model (one is fitted on
    the train side and saved with the report when no path is given) and overall importance
    of the cohort model, written as named tables; returns the table index."""
    path = out_dir or job_dir(spark, "importance_report")
    if model_path is None:
        model_path = save_model(spark, _hard_model(spark, base_dir)[1], f"{path}/model")
    tables = {
        "overall_importance": permutation_importance(spark, base_dir, model_path=model_path),
        "country_importance": permutation_importance_by_group(spark, base_dir, model_path=model_path),
    }
    return report_write(spark, tables, path)
