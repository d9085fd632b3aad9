"""Jobs over the labelled survey: encoders, strata, splits, folds and bootstrap draws.

Every job starts from the survey with exact copies counted once (one row per HCP) and
reads the population snapshot where it applies a fitted encoder to the market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.expressions import nan_to_null
from cohortlens.operators import drift
from cohortlens.operators import encode as E
from cohortlens.operators import split as S
from cohortlens.operators.prepare import collapse_rare as collapse
from cohortlens.operators.snapshot import (PROFILE_CLASSES, SURVEY_KEY, distinct_by, population_snapshot,
                                           survey_rows, to_training_names)
from cohortlens.session import keep, released
from cohortlens.sources.tables import NUMERIC_FEATURES, load

DEFAULT_TARGET = "adoption_profile"
DEFAULT_SEED = 42


def survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return survey_rows(load(spark, base_dir, "hcp_survey"))


def snapshot(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The population snapshot, limited to ``hcp_id`` and ``columns`` when given."""
    return population_snapshot(load(spark, base_dir, "hcp_population"), columns)


def eligible_groups(spark: SparkSession, base_dir: str, target: str = DEFAULT_TARGET,
                    group: str = "country") -> DataFrame:
    """Countries whose labels vary: at least two distinct target values."""
    agg = (survey(spark, base_dir).filter(F.col(group).isNotNull()).groupBy(group)
           .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(target).alias("n_labels")))
    return agg.filter(F.col("n_labels") >= 2).select(F.col(group).alias("country"), "n_rows", "n_labels")


@released
def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the surveyed HCPs, from whom models learn, differ from the current population,
    feature by feature: 0 for equal distributions, up to 1 for disjoint ones."""
    text = ["practice_setting", "channel_pref", "country", "specialty"]
    surveyed = load(spark, base_dir, "hcp_survey").dropDuplicates(SURVEY_KEY)
    delivered = load(spark, base_dir, "hcp_population")
    # Notes only tell rows apart here: their hash spares shuffling the texts.
    rows = delivered.withColumn("call_notes", F.md5("call_notes")).distinct()
    latest = delivered.groupBy("hcp_key").agg(F.max("load_ts").alias("load_ts"))
    current = to_training_names(rows.join(latest, ["hcp_key", "load_ts"], "left_semi"))
    both = (surveyed.select(F.lit(True).alias("in_survey"), *text, *NUMERIC_FEATURES)
            .unionByName(current.select(F.lit(False).alias("in_survey"), *text, *NUMERIC_FEATURES)))
    found = drift.feature_drift(keep(drift.value_counts(both, text, NUMERIC_FEATURES)))
    return found.select("feature", "survey_rows", "population_rows", "survey_missing", "population_missing", "drift")


def collapse_rare(spark: SparkSession, base_dir: str, min_obs: int = 10) -> DataFrame:
    """Countries with fewer than ``min_obs`` surveyed HCPs become ``Other``."""
    v = survey(spark, base_dir).select("hcp_id", "country")
    return collapse(v, "country", min_obs, "country_clean").select("hcp_id", "country", "country_clean")


def label_encode(spark: SparkSession, base_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Class index of each HCP's label in sorted label order."""
    v = survey(spark, base_dir)
    enc = E.fit_label_encoding(v, target)
    return v.select("hcp_id", F.col(target).alias("label"), enc.encode(target).alias("label_index"))


def ordinal_encode(spark: SparkSession, base_dir: str, column: str = "practice_setting") -> DataFrame:
    """Population practice setting coded with the survey's vocabulary; unseen -1, missing -2."""
    enc = E.fit_ordinal(survey(spark, base_dir), column)
    return snapshot(spark, base_dir, [column]).select("hcp_id", column, enc.encode().alias("code"))


def missing_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 missing flag per HCP and numeric feature (null or NaN)."""
    raw = load(spark, base_dir, "hcp_survey").dropDuplicates(["hcp_id"])
    return E.missing_indicators_long(raw, "hcp_id", NUMERIC_FEATURES)


def align_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population categories not seen in the survey (or null) become ``missing``."""
    v = survey(spark, base_dir)
    levels = {c: E.vocabulary(v, c) for c in ("practice_setting", "channel_pref")}
    return snapshot(spark, base_dir, list(levels)).select(
        "hcp_id", *[E.align_category(c, lv).alias(c) for c, lv in levels.items()])


def target_encode(spark: SparkSession, base_dir: str, target: str = DEFAULT_TARGET,
                  column: str = "practice_setting") -> DataFrame:
    """Population practice setting encoded by the smoothed mean class index of the survey."""
    v = survey(spark, base_dir)
    labels = E.fit_label_encoding(v, target)
    te = E.fit_target_encoding(v.withColumn("_y", labels.encode(target)), column, "_y")
    return te.apply(snapshot(spark, base_dir, [column])).select("hcp_id", column, "encoded")


def class_weights(spark: SparkSession, base_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Balancing weight ``n / (K * n_class)`` per HCP."""
    v = survey(spark, base_dir).select("hcp_id", F.col(target).alias("label"))
    return E.class_weights(v, "label").select("hcp_id", "label", "weight")


def stratum_key(spark: SparkSession, base_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Default stratification key ``<label>_<country>``."""
    return survey(spark, base_dir).select("hcp_id", S.stratum_key(target).alias("stratum"))


def stratified_split(spark: SparkSession, base_dir: str, target: str = DEFAULT_TARGET, test_share: float = 0.2,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Repeatable 80/20 train/test split by label-country stratum quotas."""
    v = survey(spark, base_dir).select("hcp_id", S.stratum_key(target).alias("stratum"))
    return S.stratified_split(v, "hcp_id", "stratum", test_share, seed).select("hcp_id", "split")


def three_way_split(spark: SparkSession, base_dir: str, target: str = DEFAULT_TARGET,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Repeatable 64/16/20 train/valid/test split by stratum quotas."""
    v = survey(spark, base_dir).select("hcp_id", S.stratum_key(target).alias("stratum"))
    return S.three_way_split(v, "hcp_id", "stratum", seed=seed).select("hcp_id", "split")


def stratified_folds(spark: SparkSession, base_dir: str, target: str = DEFAULT_TARGET, k: int = 5,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Fold 1..k balanced on the label."""
    v = survey(spark, base_dir).select("hcp_id", F.col(target).alias("label"))
    return S.stratified_folds(v, "hcp_id", "label", k, seed).select("hcp_id", "label", "fold")


def balanced_sample(spark: SparkSession, base_dir: str, target: str = DEFAULT_TARGET,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """One class-balanced bootstrap: the smallest class's size drawn from every class."""
    v = survey(spark, base_dir).select("hcp_id", F.col(target).alias("label"))
    return S.balanced_sample(v, "hcp_id", "label", seed).select("label", "draw_id", "hcp_id")


def stratum_proportions(spark: SparkSession, base_dir: str, target: str = DEFAULT_TARGET, k: int = 5,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Stratum shares on both sides of every fold of the label-balanced k-fold split."""
    v = survey(spark, base_dir).select("hcp_id", F.col(target).alias("label"),
                                       S.stratum_key(target).alias("stratum"))
    folded = S.stratified_folds(v, "hcp_id", "label", k, seed)
    return S.stratum_proportions(folded, "stratum")


_V = "(SELECT DISTINCT * FROM hcp_survey)"
_S = """(SELECT hcp_key AS hcp_id, practice_setting, channel_pref FROM (
           SELECT *, ROW_NUMBER() OVER (PARTITION BY hcp_key ORDER BY load_ts DESC) AS rn
           FROM (SELECT DISTINCT * FROM hcp_population)) WHERE rn = 1)"""

ELIGIBLE_GROUPS_SQL = f"""
SELECT country, COUNT(*) AS n_rows, COUNT(DISTINCT adoption_profile) AS n_labels
FROM {_V} WHERE country IS NOT NULL GROUP BY country HAVING COUNT(DISTINCT adoption_profile) >= 2
"""

COLLAPSE_RARE_SQL = f"""
SELECT hcp_id, country,
       CASE WHEN COUNT(*) OVER (PARTITION BY country) >= 10 AND country IS NOT NULL THEN country ELSE 'Other' END
         AS country_clean
FROM {_V}
"""

LABEL_ENCODE_SQL = f"""
WITH c AS (SELECT adoption_profile AS label, ROW_NUMBER() OVER (ORDER BY adoption_profile) - 1 AS label_index
           FROM (SELECT DISTINCT adoption_profile FROM {_V} WHERE adoption_profile IS NOT NULL))
SELECT v.hcp_id, v.adoption_profile AS label, CAST(c.label_index AS INTEGER) AS label_index
FROM {_V} v LEFT JOIN c ON c.label = v.adoption_profile
"""

ORDINAL_ENCODE_SQL = f"""
WITH voc AS (SELECT practice_setting AS lv, ROW_NUMBER() OVER (ORDER BY practice_setting) - 1 AS code
             FROM (SELECT DISTINCT practice_setting FROM {_V} WHERE practice_setting IS NOT NULL))
SELECT s.hcp_id, s.practice_setting,
       CAST(CASE WHEN s.practice_setting IS NULL THEN -2 ELSE COALESCE(voc.code, -1) END AS INTEGER) AS code
FROM {_S} s LEFT JOIN voc ON voc.lv = s.practice_setting
"""

MISSING_INDICATORS_SQL = f"""
SELECT hcp_id, feature, CAST(is_missing AS INTEGER) AS is_missing FROM (
  SELECT hcp_id,
    UNNEST(['years_in_practice', 'patient_volume', 'rep_visits_12m', 'email_open_rate', 'webinar_count',
            'portal_logins_90d', 'erx_share', 'remote_consult_share']) AS feature,
    UNNEST([years_in_practice IS NULL OR isnan(years_in_practice), patient_volume IS NULL OR isnan(patient_volume),
            rep_visits_12m IS NULL, email_open_rate IS NULL OR isnan(email_open_rate), webinar_count IS NULL,
            portal_logins_90d IS NULL, erx_share IS NULL OR isnan(erx_share),
            remote_consult_share IS NULL OR isnan(remote_consult_share)]) AS is_missing
  FROM {_V})
"""

ALIGN_CATEGORIES_SQL = f"""
SELECT s.hcp_id,
  CASE WHEN s.practice_setting IN (SELECT practice_setting FROM {_V} WHERE practice_setting IS NOT NULL)
       THEN s.practice_setting ELSE 'missing' END AS practice_setting,
  CASE WHEN s.channel_pref IN (SELECT channel_pref FROM {_V} WHERE channel_pref IS NOT NULL)
       THEN s.channel_pref ELSE 'missing' END AS channel_pref
FROM {_S} s
"""

TARGET_ENCODE_SQL = f"""
WITH y AS (SELECT v.*, c.idx FROM {_V} v JOIN (
             SELECT adoption_profile AS l, ROW_NUMBER() OVER (ORDER BY adoption_profile) - 1 AS idx
             FROM (SELECT DISTINCT adoption_profile FROM {_V})) c ON c.l = v.adoption_profile),
prior AS (SELECT AVG(idx) AS p FROM y),
lv AS (SELECT practice_setting, COUNT(*) AS n, AVG(idx) AS m FROM y WHERE practice_setting IS NOT NULL GROUP BY ALL),
enc AS (SELECT practice_setting, (1 / (1 + EXP(-(n - 20) / 0.2))) * m
               + (1 - 1 / (1 + EXP(-(n - 20) / 0.2))) * (SELECT p FROM prior) AS e FROM lv)
SELECT s.hcp_id, s.practice_setting, COALESCE(enc.e, (SELECT p FROM prior)) AS encoded
FROM {_S} s LEFT JOIN enc ON enc.practice_setting = s.practice_setting
"""

CLASS_WEIGHTS_SQL = f"""
SELECT hcp_id, adoption_profile AS label,
       (SELECT COUNT(*) FROM {_V}) / ((SELECT COUNT(DISTINCT adoption_profile) FROM {_V})
         * COUNT(*) OVER (PARTITION BY adoption_profile)) AS weight
FROM {_V}
"""

STRATUM_KEY_SQL = f"""
SELECT hcp_id, COALESCE(CAST(adoption_profile AS VARCHAR), 'nan') || '_' || COALESCE(CAST(country AS VARCHAR), 'nan')
  AS stratum
FROM {_V}
"""

STRATIFIED_FOLDS_SQL = f"""
SELECT hcp_id, adoption_profile AS label,
       CAST((ROW_NUMBER() OVER (PARTITION BY adoption_profile
             ORDER BY md5('42:fold:' || CAST(hcp_id AS VARCHAR)), hcp_id) - 1) % 5 + 1 AS INTEGER) AS fold
FROM {_V}
"""


# ---------------------------------------------------------------------- cohorts

def build_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surveyed HCPs summed up by specialty and country: their number, the share of each
    persona and the mean of each numeric feature. Spelling variants in case and surrounding
    white space are one cohort; HCPs without a specialty or country are left out."""
    survey = distinct_by(load(spark, base_dir, "hcp_survey"), SURVEY_KEY)

    def plain(column: str):
        return F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))

    shares = [F.avg((F.col(profile) == label).cast("double")).alias(f"{profile}_cohort_{i}_{label.lower().replace(' ', '_')}")
              for profile, labels in PROFILE_CLASSES.items() for i, label in enumerate(labels, 1)]
    means = [F.avg(nan_to_null(c) if dict(survey.dtypes)[c] == "double" else F.col(c)).alias(c) for c in NUMERIC_FEATURES]
    return (survey.withColumns({"specialty_cdv2": plain("specialty"), "country": plain("country")})
            .where("specialty_cdv2 <> '' and country <> ''").groupBy("specialty_cdv2", "country")
            .agg(F.count("*").alias("respondent_count"), *shares, *means))
