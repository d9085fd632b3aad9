"""End-to-end jobs: model screening (labelled HCPs and cohorts), search-fit-evaluate, nested
cross-validation, the selection building blocks as jobs, and the consolidated report.

Each job reads its input tables, does its work as Spark jobs, writes its named result
tables under one folder of the shared folder and returns its main table. Search budgets
(trials, folds) are arguments. A search that is started again with the same ``out_dir``
runs only the trials that its log lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.models import learners as L
from cohortlens.models.persona import Task, fit_personas, load_model, prediction_expr
from cohortlens.models.shap import shap_summary, shap_values
from cohortlens.operators import folds as FO
from cohortlens.operators import importance as I
from cohortlens.operators import metrics as M
from cohortlens.operators import trials as TR
from cohortlens.operators.encode import align_category, fit_target_encoding, index_of, vocabulary
from cohortlens.operators.prepare import dominant_class
from cohortlens.operators.split import stratified_split, stratum_key, three_way_split
from cohortlens.plans import logs, modeling as MD, scorecards as SC
from cohortlens.plans import selection as S
from cohortlens.plans.cohort_models import save_preparation
from cohortlens.session import cut_lineage, job_dir, keep, released
from cohortlens.sources.reports import champion_ranking, report_read, report_write, store_champion, store_fold_features, write_fold_metrics
from cohortlens.sources.tables import load

SEED = 42


def survey_splits(spark: SparkSession, base_dir: str, target: str = MD.DEFAULT_TARGET) -> tuple[Task, DataFrame]:
    """Survey rows with their ``split`` into train, valid and test (64/16/20) by label-country strata;
    categories of valid and test rows aligned to the training levels."""
    v = MD.training_survey(spark, base_dir)
    task = MD.survey_task(v, target)
    tagged = three_way_split(v.withColumn("_stratum", stratum_key(target)), "hcp_id", "_stratum", seed=SEED)
    tagged = keep(tagged.drop("_stratum"))
    levels = {c: vocabulary(tagged.where("split = 'train'"), c) for c in task.categorical}
    return task, tagged.withColumns({c: F.when(F.col("split") == "train", F.col(c)).otherwise(align_category(c, lv)) for c, lv in levels.items()})


def cohort_splits(spark: SparkSession, base_dir: str) -> tuple[Task, DataFrame]:
    """The cohorts with known shares, split likewise by dominant class."""
    task, _, rows = MD.cohort_training(spark, base_dir)
    return task, keep(three_way_split(_known_shares(task, rows), "cohort_id", "_stratum", seed=SEED).drop("_stratum"))


def _train_and_valid(splits: tuple[Task, DataFrame]) -> tuple[Task, DataFrame, DataFrame]:
    task, rows = splits
    return task, *[keep(rows.where(F.col("split") == part).drop("split")) for part in ("train", "valid")]


def _known_shares(task: Task, rows: DataFrame) -> DataFrame:
    """Cohorts without a null share, with their dominant class as ``_stratum``."""
    known = rows.dropna(subset=task.shares)
    return known.withColumn("_stratum", F.coalesce(dominant_class(task.shares).cast("string"), F.lit("none")))


def _scored_long(task, model_name: str, scored: DataFrame, split: str) -> DataFrame:
    return scored.select(F.lit(model_name).alias("model_name"), F.lit(split).alias("split"), task.key, "country",
                         F.col(task.label).alias("y_true"), prediction_expr(task.classes).alias("y_pred"))


def _with_shares(task: Task, scored: DataFrame, *columns) -> DataFrame:
    """Cohorts with true shares beside the predicted ones, ``prob_1`` to ``prob_K``."""
    return scored.select(*columns, task.key, "country", *task.shares,
                         *[F.get(F.col(L.PROBA), i).alias(f"prob_{i + 1}") for i in range(task.k)])


def _probs(task: Task) -> list[str]:
    return [f"prob_{i + 1}" for i in range(task.k)]


def screen(task: Task, train: DataFrame, valid: DataFrame, n_trials: int, path: str) -> dict[str, DataFrame]:
    """Tune each model family on train and valid rows, compare the best of each on the valid rows
    and pick the champion: by accuracy (hard) or soft log loss (soft). Stores the champion with
    the ranking of its own features, by permutation importance (hard) or mean absolute
    attribution (soft), under ``<path>/champion``."""
    spark = train.sparkSession
    families, features = S.FAMILIES_OF[task.mode], task.numeric + task.categorical
    encoded = S.holdout_rows(task, train, valid)
    trial_logs = L.run_parallel([lambda f=f: S.holdout_tune(task, encoded, f, n_trials, SEED, f"{path}/trial_log/{f}") for f in families])
    best = [S.best_of(trials, maximise=False) for trials in trial_logs]
    models = dict(zip(families, fit_personas(task, train, [S.candidate(task, b["models"], features, b["params"], SEED).members[0] for b in best])))
    scored_rows = [_scored_long(task, family, model.proba(valid), "valid") if task.mode == "hard"
                   else _with_shares(task, model.proba(valid), F.lit(family).alias("model_name")) for family, model in models.items()]
    scored = cut_lineage(S._union(scored_rows))
    if task.mode == "hard":
        comparison, score = M.classification_metrics(scored, ["model_name"]), "accuracy"
    else:
        comparison, score = M.model_comparison(scored, ["model_name"], task.shares, _probs(task)), "log_loss"
    best = M.pick_best(comparison, [], "model_name", score, task.mode == "hard").first()
    name = best["model_name"]
    tables = {"comparison": comparison.withColumn("champion", F.col("model_name") == name), "scored": scored,
              "trials": S._union(trial_logs)}
    if task.mode == "hard":
        def accuracy(rows: DataFrame, keys: list[str]) -> DataFrame:
            return I.hard_scores(rows, keys, task.label, task.classes).filter(F.col("metric") == "accuracy")
        importance = I.permutation_importance(models[name], valid, task.key, features, accuracy, 30, SEED)
        ranking = I.rank_within(importance.select("feature", "importance_mean"), [], "importance_mean")
    else:
        tables["attributions"] = cut_lineage(shap_values(models[name], valid, task.key))
        ranking = shap_summary(tables["attributions"], task.k).select("feature", F.col("importance").alias("importance_mean"), "rank")
    champion = spark.createDataFrame([("screen", task.mode, name, best[score])],
                                     "run_id string, mode string, champion_model string, score double")
    store_champion(champion, ranking.withColumn("model", F.lit(name)), f"{path}/champion")
    return tables


def ranked_features(spark: SparkSession, path: str) -> list[str]:
    """All features in the order of the ranking stored with the champion under ``path``."""
    return [r["feature"] for r in champion_ranking(spark, path).orderBy("rank").select("feature").collect()]


def _rank(task: Task, train: DataFrame, path: str, champion_dir: str | None, screen_trials: int) -> list[str]:
    """The stored ranking that a search cuts. Without one, the families are screened on the search's
    own train rows first, so no held-out row has a say."""
    if champion_dir is None:
        stratum = F.col(task.label) if task.mode == "hard" else dominant_class(task.shares).cast("string")
        parts = keep(stratified_split(train.withColumn("_s", F.coalesce(stratum, F.lit("none"))), task.key, "_s", 0.2, SEED, "rank",
                                      out="_part").drop("_s"))
        screen(task, parts.filter("_part = 'train'").drop("_part"), parts.filter("_part = 'test'").drop("_part"), screen_trials, path)
        champion_dir = f"{path}/champion"
    return ranked_features(train.sparkSession, champion_dir)


@released
def screen_entities(spark: SparkSession, base_dir: str, n_trials: int = 20, out_dir: str | None = None) -> DataFrame:
    """Tune four model families on labelled HCPs, compare them on the validation rows and store the
    champion with its feature ranking. Returns the comparison with the champion flagged."""
    task, train, valid = _train_and_valid(survey_splits(spark, base_dir))
    path = out_dir or job_dir(spark, "screen_entities")
    encoding = fit_target_encoding(train.withColumn("_y", index_of(task.label, task.classes)), "practice_setting", "_y")
    tables = screen(task, train, valid, n_trials, path)
    report_write(spark, {**tables, "target_encoding": encoding.table}, path)
    return tables["comparison"]


@released
def screen_cohorts(spark: SparkSession, base_dir: str, n_trials: int = 20, out_dir: str | None = None) -> DataFrame:
    """Tune model families on cohort shares, compare them on validation cohorts and store the champion
    with its feature ranking by attribution. Returns the comparison with the champion flagged."""
    task, train, valid = _train_and_valid(cohort_splits(spark, base_dir))
    path = out_dir or job_dir(spark, "screen_cohorts")
    tables = screen(task, train, valid, n_trials, path)
    tables["results"] = M.results_table(tables["scored"], ["model_name"], "country", task.shares, _probs(task))
    report_write(spark, tables, path)
    return tables["comparison"]


def _search_and_fit(task: Task, train: DataFrame, path: str, n_trials: int, k: int,
                    champion_dir: str | None, screen_trials: int):
    """Search on the train rows, fit the best candidate on all of them, save it and load it again.
    Returns the loaded model and the tables that tell of the search."""
    spark = train.sparkSession
    ranking = _rank(task, train, f"{path}/screening", champion_dir, screen_trials)
    trials, best = S.joint_search(task, train, ranking, n_trials, k, SEED, log_path=f"{path}/trial_log")
    S.fit_best(task, train, best, ranking, k, SEED).save(spark, f"{path}/model")
    chosen = [(place + 1, name) for place, name in enumerate(ranking[:best["n_features"]])]
    named = trials.select(F.lit("search").alias("run_id"), F.lit(task.mode).alias("mode"), "*")
    return load_model(spark, f"{path}/model"), {"trials": trials, "best_trial": TR.best_trial(named),
                                                "final_features": spark.createDataFrame(chosen, "rank int, feature string")}


@released
def train_and_evaluate(spark: SparkSession, base_dir: str, n_trials: int = 20, k: int = 5,
                       champion_dir: str | None = None, screen_trials: int = 20, out_dir: str | None = None) -> DataFrame:
    """Search features and models under cross-validation on the 80% training split, fit and save
    the final (stacked when several) model, and report held-out metrics per country, the
    confusion matrix, the class report, chosen features and the best trial. Returns the
    per-country metrics of the test rows. ``champion_dir`` names a screening's stored champion."""
    v = MD.training_survey(spark, base_dir)
    task = MD.survey_task(v)
    tagged = stratified_split(v.withColumn("_stratum", stratum_key(task.label)), "hcp_id", "_stratum", 0.2, SEED)
    tagged = keep(tagged.drop("_stratum"))
    path = out_dir or job_dir(spark, "train_and_evaluate")
    model, tables = _search_and_fit(task, tagged.filter(F.col("split") == "train").drop("split"), path, n_trials, k,
                                    champion_dir, screen_trials)
    scored = keep(_scored_long(task, "final", model.proba(tagged.filter(F.col("split") == "test").drop("split")), "test"))
    by_country = M.metrics_by_group(scored, ["model_name", "split"], "country")
    report_write(spark, {
        "metrics_by_country": by_country,
        "confusion_matrix": M.confusion_matrix(scored, ["model_name", "split"], ["model_name"]),
        "classification_report": M.classification_report(scored, ["model_name", "split"]),
        "prediction_table": scored,
        **tables,
    }, path)
    return by_country


@released
def train_and_evaluate_cohorts(spark: SparkSession, base_dir: str, n_trials: int = 20, k: int = 5,
                               champion_dir: str | None = None, screen_trials: int = 20, out_dir: str | None = None) -> DataFrame:
    """The same for cohort shares: search by soft log loss on 80% of the cohorts, fit and save the
    final model with its preparation, and report soft metrics of train and test cohorts per
    territory and overall. Cohorts with a null share are left out."""
    task, prep, rows = MD.cohort_training(spark, base_dir)
    tagged = keep(stratified_split(_known_shares(task, rows), "cohort_id", "_stratum", 0.2, SEED).drop("_stratum"))
    path = out_dir or job_dir(spark, "train_and_evaluate_cohorts")
    model, tables = _search_and_fit(task, tagged.filter(F.col("split") == "train").drop("split"), path, n_trials, k,
                                    champion_dir, screen_trials)
    save_preparation(spark, prep, path)
    scored = keep(_with_shares(task, model.proba(tagged), "split"))
    results = M.results_table(scored, ["split"], "country", task.shares, _probs(task))
    report_write(spark, {"results": results, "prediction_table": scored, **tables}, path)
    return results.select("split", "country", "profile", "sample_size", "mae", "mse", "r2", "log_loss")


@released
def nested_cv(spark: SparkSession, base_dir: str, outer_k: int = 5, n_trials: int = 20, inner_k: int = 5,
              champion_dir: str | None = None, screen_trials: int = 20, out_dir: str | None = None) -> DataFrame:
    """Joint search inside each of five outer folds, refit, score the held-out fold; writes
    per-fold, per-country metrics, fold summaries, stratum proportions and the features
    chosen per fold. Returns the per-fold metrics."""
    v = keep(MD.training_survey(spark, base_dir))
    task = MD.survey_task(v)
    path = out_dir or job_dir(spark, "nested_cv")
    tables = S.nested_cv(task, v, lambda train, fold: _rank(task, train, f"{path}/screening_{fold}", champion_dir, screen_trials),
                         outer_k, n_trials, inner_k, SEED, log_path=f"{path}/trial_log")
    store_fold_features(tables["fold_features"], f"{path}/fold_features_json")
    by_fold = tables["fold_metrics"].select("fold", "country", F.col("gmean_f1").alias("value"), F.col("sample_size").cast("long").alias("sample_size"))
    write_fold_metrics(by_fold.select("*", F.lit(logs.OWN_RUN).alias("run_id"), F.lit(task.mode).alias("mode"), F.lit("test").alias("split"),
                                      F.lit(FO.GMEAN_METRIC).alias("metric")), f"{path}/objective_by_fold")
    report_write(spark, tables, path)
    return tables["fold_metrics"]


def _metric_rows(task: Task, scored: DataFrame) -> DataFrame:
    """Objective per fold, overall and per country, as rows of the table ``single_cv_metrics``."""
    overall = S.score_rows(task, scored, ["_fold"]).withColumn("country", F.lit(None).cast("string"))
    rows = overall.unionByName(S.score_rows(task, scored.dropna(subset=["country"]), ["_fold", "country"]))
    return rows.select(F.lit(logs.OWN_RUN).alias("run_id"), F.lit(task.mode).alias("mode"), F.lit("validation").alias("split"),
                       F.col("_fold").alias("fold"), "country", F.lit(FO.OBJECTIVE_METRIC[task.mode]).alias("metric"),
                       F.col("objective").alias("value"), F.col("test_rows").cast("long").alias("sample_size"))


@released
def cross_validate(spark: SparkSession, base_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Per-fold objective of one candidate in each mode (forest on labelled HCPs: geometric-mean
    F1; softmax boosting on cohorts: soft log loss) under stratified k-fold, with the mean;
    the stratum proportions and the objectives per country are written beside it."""
    v = keep(MD.training_survey(spark, base_dir))
    cohort_task, _, cohorts = MD.cohort_training(spark, base_dir)
    known = keep(_known_shares(cohort_task, cohorts).drop("_stratum"))
    folds, shares, metrics = [], [], []
    for task, rows, learner in ((MD.survey_task(v), v, MD.subsampled_forest()), (cohort_task, known, MD.softmax_boost())):
        scored, proportions = S.cross_validate(task, rows, learner, k=k, seed=SEED)
        folds.append(S.fold_objectives(task, scored).withColumn("mode", F.lit(task.mode)))
        shares.append(proportions.withColumn("mode", F.lit(task.mode)))
        metrics.append(_metric_rows(task, scored))
    found = S._union(folds).withColumn("mean_objective", F.avg("objective").over(Window.partitionBy("mode")))
    report_write(spark, {"folds": found, "stratum_proportions": S._union(shares), "single_cv_metrics": S._union(metrics)},
                 out_dir or job_dir(spark, "cross_validate"))
    return found


@released
def holdout_tune(spark: SparkSession, base_dir: str, n_trials: int = 20, log_path: str | None = None) -> DataFrame:
    """Tune the boosted family on the labelled train/valid split (1 - accuracy) and the soft
    forest on cohorts (soft log loss); every trial is logged, and a restarted search skips
    the trials already in the log."""
    path = log_path or job_dir(spark, "holdout_trials")
    task, train, valid = _train_and_valid(survey_splits(spark, base_dir))
    hard = S.holdout_tune(task, S.holdout_rows(task, train, valid), "boosted", n_trials, SEED, f"{path}/hard")
    task, train, valid = _train_and_valid(cohort_splits(spark, base_dir))
    soft = S.holdout_tune(task, S.holdout_rows(task, train, valid), "soft_forest", n_trials, SEED, f"{path}/soft")
    return hard.withColumn("mode", F.lit("hard")).unionByName(soft.withColumn("mode", F.lit("soft")))


@released
def joint_search(spark: SparkSession, base_dir: str, n_trials: int = 20, k: int = 5,
                 champion_dir: str | None = None, screen_trials: int = 20, out_dir: str | None = None) -> DataFrame:
    """Search feature count, base-model subset, parameters and meta-learner on labelled HCPs,
    each candidate scored by stratified cross-validation (geometric-mean F1)."""
    v = keep(MD.training_survey(spark, base_dir))
    task = MD.survey_task(v)
    path = out_dir or job_dir(spark, "joint_search")
    ranking = _rank(task, v, f"{path}/screening", champion_dir, screen_trials)
    return S.joint_search(task, v, ranking, n_trials, k, SEED, log_path=f"{path}/trial_log")[0]


@released
def consolidated_report(spark: SparkSession, base_dir: str, search_dir: str | None = None, importance_dir: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Class report, test-versus-population distributions (overall and per country),
    train-test scorecard, cross-validation comparison, general evaluation and best trials,
    written as one set of named tables. Takes up the final features from the folder of a
    search-fit-evaluate job and the importances from that of an importance report, when
    given. Returns the table index."""
    parsed = logs.parsed_fold_metrics(spark, base_dir)
    compare = FO.train_test_compare(parsed)
    cv = logs.cv_compare(spark, base_dir)
    tables = {
        "classification_report": SC.classification_report(spark, base_dir),
        "distribution_compare": SC.distribution_compare(spark, base_dir),
        "group_distribution_compare": SC.group_distribution_compare(spark, base_dir),
        "train_test_compare": compare,
        "cv_compare": cv,
        "general_evaluation": logs.general_evaluation(spark, base_dir),
        "fold_summary": FO.fold_summary(parsed),
        "best_trial": TR.best_trial(load(spark, base_dir, "search_trials")),
        "label_distribution": SC.label_distribution(spark, base_dir),
        "share_distribution": SC.share_distribution(spark, base_dir),
    }
    if search_dir:
        tables["final_features"] = report_read(spark, search_dir, "final_features")
    if importance_dir:
        tables |= {name: report_read(spark, importance_dir, name) for name in ("overall_importance", "country_importance")}
    return report_write(spark, tables, out_dir or job_dir(spark, "consolidated_report"))

