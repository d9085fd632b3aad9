"""Scorecards over logged predictions: metrics, reports, distributions and champions.

Each function reads the tables it needs from ``base_dir`` and returns a DataFrame. The
``*_SQL`` constants state the same results in plain SQL over the input tables; the test
suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import distributions as D
from cohortlens.operators import metrics as M
from cohortlens.operators.encode import index_of, vocabulary
from cohortlens.operators.snapshot import PREDICTION_LOG_KEY, PROFILE_CLASSES, SURVEY_KEY, distinct_by, survey_rows
from cohortlens.session import job_dir
from cohortlens.sources.reports import CHAMPION_SCHEMA, store_champion
from cohortlens.sources.tables import NUMERIC_FEATURES, load, write_table

RUN_KEYS = ["run_id", "model_name", "split"]
TRUTH = ["true_share_1", "true_share_2", "true_share_3"]
PROBS = ["prob_1", "prob_2", "prob_3"]


def prediction_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged label predictions, exact copies once."""
    return distinct_by(load(spark, base_dir, "prediction_log"), PREDICTION_LOG_KEY)


def labelled_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged predictions that carry a truth (population rows excluded)."""
    # Copies are equal, so the filter can go first and reach the scan.
    return distinct_by(load(spark, base_dir, "prediction_log").filter(F.col("y_true").isNotNull()), PREDICTION_LOG_KEY)


def share_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "cohort_prediction_log")


# ---------------------------------------------------------------------- hard-mode metrics

def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, weighted precision/recall/F1 and geometric-mean F1 per run, model, split."""
    return M.classification_metrics(labelled_rows(spark, base_dir), RUN_KEYS)


def gmean_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geometric-mean F1 over true classes per run, model and split."""
    return M.gmean_f1(labelled_rows(spark, base_dir), RUN_KEYS)


def metrics_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard-mode metrics per country plus an ``All`` row per run, model and split."""
    return M.metrics_by_group(labelled_rows(spark, base_dir), RUN_KEYS, "country")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled truth x prediction counts over each run's labels."""
    return M.confusion_matrix(labelled_rows(spark, base_dir), RUN_KEYS, ["run_id"])


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and average rows."""
    return M.classification_report(labelled_rows(spark, base_dir), RUN_KEYS)


# ---------------------------------------------------------------------- soft-mode metrics

def soft_log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean soft log loss of predicted shares per run, model and split."""
    return M.soft_log_loss(share_rows(spark, base_dir), RUN_KEYS, TRUTH, PROBS)


def soft_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAE, MSE, R2 per class and an ``All Profiles`` row carrying log loss."""
    return M.soft_metrics(share_rows(spark, base_dir), RUN_KEYS, TRUTH, PROBS)


def model_comparison(spark: SparkSession, base_dir: str, split: str = "test") -> DataFrame:
    """Overall soft metrics of each model of a run on one split."""
    rows = share_rows(spark, base_dir).filter(F.col("split") == split)
    return M.model_comparison(rows, ["run_id", "model_name"], TRUTH, PROBS)


def results_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Soft metrics per territory and overall for every model and split."""
    return M.results_table(share_rows(spark, base_dir), RUN_KEYS, "country", TRUTH, PROBS)


def prediction_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, range and spread of predicted shares; flags collapsed models."""
    return M.prediction_spread(share_rows(spark, base_dir), RUN_KEYS, PROBS)


# ---------------------------------------------------------------------- distributions

def _population(spark: SparkSession, base_dir: str) -> DataFrame:
    return prediction_rows(spark, base_dir).filter(F.col("split") == "population")


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent of scored population HCPs per predicted persona, per run and model."""
    return D.label_distribution(_population(spark, base_dir), ["run_id", "model_name"]) \
        .select("run_id", "model_name", "label", "count", "percent")


def label_distribution_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country, percent of scored population HCPs per persona, zero-filled."""
    return D.label_distribution_by_group(_population(spark, base_dir), ["run_id", "model_name"], "country")


def share_distribution_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean predicted class share per territory of the scored cohort population."""
    rows = share_rows(spark, base_dir).filter(F.col("split") == "population")
    return D.share_distribution_by_group(rows, ["run_id", "model_name"], "country", PROBS)


def share_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall predicted share per class as the mean of territory means, in percent."""
    return D.share_distribution(share_distribution_by_group(spark, base_dir), ["run_id", "model_name"])


def _run_rows(spark: SparkSession, base_dir: str, run_id: str | None, model_name: str) -> DataFrame:
    rows = prediction_rows(spark, base_dir).filter(F.col("model_name") == model_name)
    if run_id is None:
        run_id = first_run(rows)
    return rows.filter(F.col("run_id") == run_id)


def first_run(rows: DataFrame) -> str | None:
    """The first run id in binary order (the default run of single-run reports)."""
    first = rows.select(F.min(F.col("run_id").cast("binary")).cast("string")).first()
    return first[0] if first else None


def distribution_compare(spark: SparkSession, base_dir: str, run_id: str | None = None,
                         model_name: str = "stack") -> DataFrame:
    """Predicted persona percentages of the test rows beside those of the population."""
    rows = _run_rows(spark, base_dir, run_id, model_name)
    return D.distribution_compare(rows.filter(F.col("split") == "test"), rows.filter(F.col("split") == "population"))


def group_distribution_compare(spark: SparkSession, base_dir: str, run_id: str | None = None,
                               model_name: str = "stack") -> DataFrame:
    """Per country, predicted persona shares of the test set beside the population's."""
    rows = _run_rows(spark, base_dir, run_id, model_name)
    return D.group_distribution_compare(rows.filter(F.col("split") == "test"),
                                        rows.filter(F.col("split") == "population"), "country")


def prediction_table(spark: SparkSession, base_dir: str, run_id: str | None = None,
                     model_name: str = "stack") -> DataFrame:
    """Held-out HCPs with survey truth and logged prediction side by side."""
    rows = _run_rows(spark, base_dir, run_id, model_name).filter(F.col("split") == "test")
    target = rows.select(F.first("target")).first()
    target = target[0] if target and target[0] in ("adoption_profile", "digital_profile") else "adoption_profile"
    survey = distinct_by(load(spark, base_dir, "hcp_survey"), SURVEY_KEY)
    joined = rows.select("hcp_id", F.col("y_true").alias("logged_true"), "y_pred").join(
        survey.select("hcp_id", "country", F.col(target).alias("y_true")), "hcp_id", "inner")
    return joined.select("hcp_id", "country", "y_true", "logged_true", "y_pred",
                         (F.col("y_pred") == F.col("y_true")).alias("correct"))


# ---------------------------------------------------------------------- champions, diagnostics

def select_champion(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per run, the best model on the validation split: highest accuracy (hard runs) or
    lowest soft log loss (soft runs); ties to the first model name. Stores the champion record and returns it."""
    hard = M.accuracy(labelled_rows(spark, base_dir).filter(F.col("split") == "valid"), ["run_id", "model_name"])
    soft = M.soft_log_loss(share_rows(spark, base_dir).filter(F.col("split") == "valid"),
                           ["run_id", "model_name"], TRUTH, PROBS)
    best_hard = M.pick_best(hard, ["run_id"], "model_name", "accuracy", True)
    best_soft = M.pick_best(soft, ["run_id"], "model_name", "log_loss", False)
    best = (best_hard.select("run_id", F.lit("hard").alias("mode"), F.col("model_name").alias("champion_model"),
                             F.col("accuracy").alias("score"))
            .unionByName(best_soft.select("run_id", F.lit("soft").alias("mode"),
                                          F.col("model_name").alias("champion_model"),
                                          F.col("log_loss").alias("score"))))
    path = store_champion(best, None, out_dir or job_dir(spark, "champions"))
    return spark.read.schema(CHAMPION_SCHEMA).json(f"{path}/champion")


def holdout_with_truth(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The held-out HCPs of every run and model with their surveyed features, surveyed persona (``y_true``) and predicted
    one, for error analysis. HCPs that were not surveyed are absent. Written as a table."""
    logged = (load(spark, base_dir, "prediction_log").where("split = 'test'").select(*PREDICTION_LOG_KEY, "target", "y_pred")
              .dropDuplicates(PREDICTION_LOG_KEY).drop("split"))
    surveyed = survey_rows(load(spark, base_dir, "hcp_survey"))
    truth = F.coalesce(*[F.when(F.col("target") == t, F.col(t)) for t in PROFILE_CLASSES])
    features = [c for c in surveyed.columns if c not in ("hcp_id", "surveyed_at", *PROFILE_CLASSES)]
    path = out_dir or job_dir(spark, "holdout")
    write_table(logged.join(surveyed, "hcp_id").select("run_id", "model_name", "hcp_id", "target", *features, truth.alias("y_true"), "y_pred"), path)
    return spark.read.parquet(path)


def group_diagnostics(spark: SparkSession, base_dir: str, run_id: str | None = None, model_name: str = "stack",
                      split: str = "test") -> DataFrame:
    """Per country with varying labels: baseline accuracy, summed sample std of the numeric
    features and population std of the predicted class index."""
    rows = _run_rows(spark, base_dir, run_id, model_name).filter(
        (F.col("split") == split) & F.col("country").isNotNull())
    survey = survey_rows(load(spark, base_dir, "hcp_survey")).select("hcp_id", *NUMERIC_FEATURES)
    joined = rows.select("hcp_id", "country", "y_true", "y_pred").join(survey, "hcp_id", "inner")
    labels = vocabulary(joined.select(F.explode(F.array("y_true", "y_pred")).alias("l")), "l")
    return diagnostics(joined, "country", labels)


def diagnostics(joined: DataFrame, group: str, labels: list[str]) -> DataFrame:
    """The per-group diagnostic columns, for groups with at least two true labels."""
    spread = sum((F.coalesce(F.stddev_samp(F.col(f).cast("double")), F.lit(0.0)) for f in NUMERIC_FEATURES),
                 F.lit(0.0))
    agg = joined.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.coalesce(F.col("y_pred") == F.col("y_true"), F.lit(False)).cast("double")).alias("baseline_score"),
        spread.alias("feature_spread"),
        F.stddev_pop(index_of("y_pred", labels).cast("double")).alias("prediction_spread"),
        F.count_distinct("y_true").alias("_labels"))
    return agg.filter(F.col("_labels") >= 2).drop("_labels")


# ---------------------------------------------------------------------- reference SQL

_FEATURES = """country, specialty, practice_setting, channel_pref,
  nullif(years_in_practice, 'nan'::DOUBLE) AS years_in_practice, nullif(patient_volume, 'nan'::DOUBLE) AS patient_volume, rep_visits_12m,
  nullif(email_open_rate, 'nan'::DOUBLE) AS email_open_rate, webinar_count, portal_logins_90d,
  nullif(erx_share, 'nan'::DOUBLE) AS erx_share, nullif(remote_consult_share, 'nan'::DOUBLE) AS remote_consult_share"""

HOLDOUT_WITH_TRUTH_SQL = f"""
SELECT run_id, model_name, hcp_id, target, s.* EXCLUDE (hcp_id, adoption_profile, digital_profile),
       CASE target WHEN 'adoption_profile' THEN adoption_profile ELSE digital_profile END AS y_true, y_pred
FROM (SELECT DISTINCT run_id, model_name, hcp_id, target, y_pred FROM prediction_log WHERE split = 'test')
JOIN (SELECT DISTINCT hcp_id, adoption_profile, digital_profile, {_FEATURES} FROM hcp_survey) s USING (hcp_id)
"""

_LABELLED = "(SELECT DISTINCT * FROM prediction_log WHERE y_true IS NOT NULL)"


def _class_sql(group_cols: str, rows: str = _LABELLED) -> str:
    return f"""
WITH p AS (SELECT * FROM {rows}),
cls AS (SELECT DISTINCT {group_cols}, y_true AS c FROM p
        UNION SELECT DISTINCT {group_cols}, y_pred AS c FROM p WHERE y_pred IS NOT NULL),
s AS (SELECT {', '.join('cls.' + g.strip() for g in group_cols.split(','))}, cls.c,
             SUM(CASE WHEN p.y_true = cls.c THEN 1 ELSE 0 END) AS support,
             SUM(CASE WHEN p.y_pred = cls.c THEN 1 ELSE 0 END) AS predicted,
             SUM(CASE WHEN p.y_true = cls.c AND p.y_pred = cls.c THEN 1 ELSE 0 END) AS tp
      FROM cls JOIN p USING ({group_cols}) GROUP BY ALL),
sc AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS prec,
              CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS rec,
              CASE WHEN support + predicted = 0 THEN 0.0 ELSE 2.0 * tp / (support + predicted) END AS f1
       FROM s)"""


def _metrics_select(group_cols: str) -> str:
    return f"""
SELECT {group_cols}, CAST(SUM(support) AS BIGINT) AS sample_size, SUM(tp) / SUM(support) AS accuracy,
       SUM(prec * support) / SUM(support) AS precision, SUM(rec * support) / SUM(support) AS recall,
       SUM(f1 * support) / SUM(support) AS f1,
       CASE WHEN MIN(CASE WHEN support > 0 THEN f1 END) = 0 THEN 0.0
            ELSE EXP(AVG(CASE WHEN support > 0 THEN LN(f1) END)) END AS gmean_f1
FROM sc GROUP BY {group_cols}"""


CLASSIFICATION_METRICS_SQL = _class_sql("run_id, model_name, split") + _metrics_select("run_id, model_name, split")

GMEAN_F1_SQL = ("SELECT run_id, model_name, split, gmean_f1 FROM (" + CLASSIFICATION_METRICS_SQL + ")")

METRICS_BY_GROUP_SQL = _class_sql(
    "run_id, model_name, split, country",
    f"(SELECT * FROM {_LABELLED} WHERE country IS NOT NULL "
    f"UNION ALL SELECT * REPLACE ('All' AS country) FROM {_LABELLED})",
) + _metrics_select("run_id, model_name, split, country")

CLASSIFICATION_REPORT_SQL = _class_sql("run_id, model_name, split") + """
SELECT run_id, model_name, split, c AS label, prec AS precision, rec AS recall, f1, CAST(support AS BIGINT) AS support
FROM sc
UNION ALL
SELECT run_id, model_name, split, 'accuracy', NULL, NULL, SUM(tp) / SUM(support), CAST(SUM(support) AS BIGINT)
FROM sc GROUP BY ALL
UNION ALL
SELECT run_id, model_name, split, 'macro avg', AVG(prec), AVG(rec), AVG(f1), CAST(SUM(support) AS BIGINT)
FROM sc GROUP BY ALL
UNION ALL
SELECT run_id, model_name, split, 'weighted avg', SUM(prec * support) / SUM(support),
       SUM(rec * support) / SUM(support), SUM(f1 * support) / SUM(support), CAST(SUM(support) AS BIGINT)
FROM sc GROUP BY ALL
"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS (SELECT * FROM {_LABELLED}),
lab AS (SELECT DISTINCT run_id, y_true AS l FROM p UNION SELECT DISTINCT run_id, y_pred FROM p WHERE y_pred IS NOT NULL),
g AS (SELECT DISTINCT run_id, model_name, split FROM p)
SELECT g.run_id, g.model_name, g.split, a.l AS true_label, b.l AS predicted_label,
       CAST((SELECT COUNT(*) FROM p WHERE p.run_id = g.run_id AND p.model_name = g.model_name
             AND p.split = g.split AND p.y_true = a.l AND p.y_pred = b.l) AS BIGINT) AS count
FROM g JOIN lab a ON a.run_id = g.run_id JOIN lab b ON b.run_id = g.run_id
"""

_COMPLETE = ("(SELECT * FROM cohort_prediction_log WHERE true_share_1 IS NOT NULL AND true_share_2 IS NOT NULL "
             "AND true_share_3 IS NOT NULL)")
_ROW_LL = ("-(true_share_1 * LN(LEAST(GREATEST(prob_1, 1e-15), 1 - 1e-15)) "
           "+ true_share_2 * LN(LEAST(GREATEST(prob_2, 1e-15), 1 - 1e-15)) "
           "+ true_share_3 * LN(LEAST(GREATEST(prob_3, 1e-15), 1 - 1e-15)))")

SOFT_LOG_LOSS_SQL = f"""
SELECT run_id, model_name, split, COUNT(*) AS n, AVG({_ROW_LL}) AS log_loss
FROM {_COMPLETE} GROUP BY ALL
"""


def _soft_sql(group_cols: str, rows: str = _COMPLETE) -> str:
    per_class = []
    for k in (1, 2, 3):
        per_class.append(f"""
SELECT {group_cols}, '{k}' AS profile, COUNT(*) AS sample_size,
       AVG(ABS(true_share_{k} - prob_{k})) AS mae, AVG((true_share_{k} - prob_{k}) ^ 2) AS mse,
       CASE WHEN COUNT(*) < 2 THEN NULL
            WHEN SUM((true_share_{k} - m{k}) ^ 2) = 0 THEN
                 CASE WHEN SUM((true_share_{k} - prob_{k}) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - SUM((true_share_{k} - prob_{k}) ^ 2) / SUM((true_share_{k} - m{k}) ^ 2) END AS r2,
       CAST(NULL AS DOUBLE) AS log_loss
FROM q GROUP BY {group_cols}""")
    body = " UNION ALL ".join(per_class)
    return f"""
WITH base AS (SELECT * FROM {rows}),
q AS (SELECT *, AVG(true_share_1) OVER w AS m1, AVG(true_share_2) OVER w AS m2, AVG(true_share_3) OVER w AS m3
      FROM base WINDOW w AS (PARTITION BY {group_cols})),
c AS ({body}),
ll AS (SELECT {group_cols}, AVG({_ROW_LL}) AS log_loss FROM q GROUP BY {group_cols})
SELECT * FROM c
UNION ALL
SELECT {group_cols}, 'All Profiles', MAX(sample_size), AVG(mae), AVG(mse),
       CASE WHEN COUNT(r2) < 3 THEN NULL ELSE AVG(r2) END, (SELECT ll.log_loss FROM ll WHERE
       {' AND '.join(f'll.{g.strip()} IS NOT DISTINCT FROM c.{g.strip()}' for g in group_cols.split(','))})
FROM c GROUP BY {group_cols}
"""


SOFT_METRICS_SQL = _soft_sql("run_id, model_name, split")

RESULTS_TABLE_SQL = _soft_sql(
    "run_id, model_name, split, country",
    f"(SELECT * FROM {_COMPLETE} WHERE country IS NOT NULL UNION ALL SELECT * REPLACE ('All' AS country) "
    f"FROM {_COMPLETE})")

MODEL_COMPARISON_SQL = f"""
SELECT run_id, model_name, 'softweights' AS mode, sample_size, log_loss, mae, mse, r2
FROM ({_soft_sql('run_id, model_name, split')}) WHERE split = 'test' AND profile = 'All Profiles'
"""

PREDICTION_SPREAD_SQL = """
WITH s AS (SELECT run_id, model_name, split,
                  AVG(prob_1) a1, MIN(prob_1) n1, MAX(prob_1) x1, STDDEV_POP(prob_1) s1,
                  AVG(prob_2) a2, MIN(prob_2) n2, MAX(prob_2) x2, STDDEV_POP(prob_2) s2,
                  AVG(prob_3) a3, MIN(prob_3) n3, MAX(prob_3) x3, STDDEV_POP(prob_3) s3
           FROM cohort_prediction_log GROUP BY ALL)
SELECT run_id, model_name, split, k AS class_index,
       CASE k WHEN 1 THEN a1 WHEN 2 THEN a2 ELSE a3 END AS mean,
       CASE k WHEN 1 THEN n1 WHEN 2 THEN n2 ELSE n3 END AS min,
       CASE k WHEN 1 THEN x1 WHEN 2 THEN x2 ELSE x3 END AS max,
       CASE k WHEN 1 THEN s1 WHEN 2 THEN s2 ELSE s3 END AS std,
       COALESCE(s1 < 1e-6 AND s2 < 1e-6 AND s3 < 1e-6, FALSE) AS collapsed
FROM s, (SELECT UNNEST([1, 2, 3]) AS k)
"""

_POP = "(SELECT DISTINCT * FROM prediction_log WHERE split = 'population')"

LABEL_DISTRIBUTION_SQL = f"""
SELECT run_id, model_name, y_pred AS label, COUNT(*) AS count,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY run_id, model_name) AS percent
FROM {_POP} GROUP BY run_id, model_name, y_pred
"""

LABEL_DISTRIBUTION_BY_GROUP_SQL = f"""
WITH p AS (SELECT * FROM {_POP} WHERE country IS NOT NULL),
lab AS (SELECT DISTINCT run_id, model_name, y_pred AS label FROM p WHERE y_pred IS NOT NULL),
g AS (SELECT run_id, model_name, country, COUNT(*) AS n FROM p GROUP BY ALL),
c AS (SELECT run_id, model_name, country, y_pred AS label, COUNT(*) AS k FROM p GROUP BY ALL)
SELECT g.run_id, g.model_name, g.country, lab.label, 100.0 * COALESCE(c.k, 0) / g.n AS percent
FROM g JOIN lab USING (run_id, model_name)
LEFT JOIN c ON c.run_id = g.run_id AND c.model_name = g.model_name AND c.country = g.country AND c.label = lab.label
"""

SHARE_DISTRIBUTION_BY_GROUP_SQL = """
SELECT run_id, model_name, country, COUNT(*) AS n_cohorts, AVG(prob_1) AS mean_1, AVG(prob_2) AS mean_2,
       AVG(prob_3) AS mean_3
FROM cohort_prediction_log WHERE split = 'population' GROUP BY ALL
"""

SHARE_DISTRIBUTION_SQL = f"""
WITH g AS ({SHARE_DISTRIBUTION_BY_GROUP_SQL})
SELECT run_id, model_name, 1 AS class_index, 100 * AVG(mean_1) AS percent FROM g GROUP BY ALL
UNION ALL SELECT run_id, model_name, 2, 100 * AVG(mean_2) FROM g GROUP BY ALL
UNION ALL SELECT run_id, model_name, 3, 100 * AVG(mean_3) FROM g GROUP BY ALL
"""

_FIRST_STACK = ("(SELECT DISTINCT * FROM prediction_log WHERE model_name = 'stack' AND run_id = "
                "(SELECT MIN(run_id) FROM prediction_log WHERE model_name = 'stack'))")

DISTRIBUTION_COMPARE_SQL = f"""
WITH r AS (SELECT * FROM {_FIRST_STACK}),
t AS (SELECT y_pred AS label, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS test_percent
      FROM r WHERE split = 'test' GROUP BY ALL),
p AS (SELECT y_pred AS label, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS population_percent
      FROM r WHERE split = 'population' GROUP BY ALL)
SELECT label, test_percent, population_percent FROM t JOIN p USING (label)
"""


def _side_sql(side: str, out: str) -> str:
    return f"""(SELECT g.country, lab.label, 100.0 * COALESCE(c.k, 0) / g.n AS {out}
   FROM (SELECT country, COUNT(*) n FROM r WHERE split = '{side}' AND country IS NOT NULL GROUP BY ALL) g
   CROSS JOIN (SELECT DISTINCT y_pred AS label FROM r WHERE split = '{side}' AND country IS NOT NULL
               AND y_pred IS NOT NULL) lab
   LEFT JOIN (SELECT country, y_pred AS label, COUNT(*) k FROM r WHERE split = '{side}' AND country IS NOT NULL
              GROUP BY ALL) c ON c.country = g.country AND c.label = lab.label)"""


GROUP_DISTRIBUTION_COMPARE_SQL = f"""
WITH r AS (SELECT * FROM {_FIRST_STACK})
SELECT t.country, t.label, t.test_percent, p.population_percent
FROM {_side_sql('test', 'test_percent')} t JOIN {_side_sql('population', 'population_percent')} p
  ON t.country = p.country AND t.label = p.label
"""

PREDICTION_TABLE_SQL = f"""
WITH r AS (SELECT * FROM {_FIRST_STACK} WHERE split = 'test'),
s AS (SELECT DISTINCT * FROM hcp_survey)
SELECT r.hcp_id, s.country,
       CASE WHEN r.target = 'digital_profile' THEN s.digital_profile ELSE s.adoption_profile END AS y_true,
       r.y_true AS logged_true, r.y_pred,
       r.y_pred = (CASE WHEN r.target = 'digital_profile' THEN s.digital_profile ELSE s.adoption_profile END)
         AS correct
FROM r JOIN s ON r.hcp_id = s.hcp_id
"""

SELECT_CHAMPION_SQL = f"""
WITH h AS (SELECT run_id, model_name, AVG(CASE WHEN y_pred = y_true THEN 1.0 ELSE 0.0 END) AS score
           FROM {_LABELLED} WHERE split = 'valid' GROUP BY ALL),
s AS (SELECT run_id, model_name, AVG({_ROW_LL}) AS score FROM {_COMPLETE} WHERE split = 'valid' GROUP BY ALL)
SELECT run_id, 'hard' AS mode, arg_min(model_name, (-score, model_name)) AS champion_model, MAX(score) AS score
FROM h GROUP BY run_id
UNION ALL
SELECT run_id, 'soft', arg_min(model_name, (score, model_name)), MIN(score) FROM s GROUP BY run_id
"""

GROUP_DIAGNOSTICS_SQL = f"""
WITH r AS (SELECT * FROM {_FIRST_STACK} WHERE split = 'test' AND country IS NOT NULL),
s AS (SELECT DISTINCT hcp_id,
        CASE WHEN isnan(years_in_practice) THEN NULL ELSE years_in_practice END AS f1,
        CASE WHEN isnan(patient_volume) THEN NULL ELSE patient_volume END AS f2,
        CAST(rep_visits_12m AS DOUBLE) AS f3,
        CASE WHEN isnan(email_open_rate) THEN NULL ELSE email_open_rate END AS f4,
        CAST(webinar_count AS DOUBLE) AS f5, CAST(portal_logins_90d AS DOUBLE) AS f6,
        CASE WHEN isnan(erx_share) THEN NULL ELSE erx_share END AS f7,
        CASE WHEN isnan(remote_consult_share) THEN NULL ELSE remote_consult_share END AS f8
      FROM hcp_survey),
lab AS (SELECT y_pred AS l, ROW_NUMBER() OVER (ORDER BY y_pred) - 1 AS idx
        FROM (SELECT y_pred FROM r JOIN s USING (hcp_id) WHERE y_pred IS NOT NULL
              UNION SELECT y_true FROM r JOIN s USING (hcp_id) WHERE y_true IS NOT NULL)),
j AS (SELECT r.country, r.y_true, r.y_pred, lab.idx, s.* FROM r JOIN s USING (hcp_id) LEFT JOIN lab ON lab.l = r.y_pred)
SELECT country, COUNT(*) AS n, AVG(CASE WHEN y_pred = y_true THEN 1.0 ELSE 0.0 END) AS baseline_score,
       COALESCE(STDDEV_SAMP(f1), 0) + COALESCE(STDDEV_SAMP(f2), 0) + COALESCE(STDDEV_SAMP(f3), 0)
       + COALESCE(STDDEV_SAMP(f4), 0) + COALESCE(STDDEV_SAMP(f5), 0) + COALESCE(STDDEV_SAMP(f6), 0)
       + COALESCE(STDDEV_SAMP(f7), 0) + COALESCE(STDDEV_SAMP(f8), 0) AS feature_spread,
       STDDEV_POP(idx) AS prediction_spread
FROM j GROUP BY country HAVING COUNT(DISTINCT y_true) >= 2
"""
