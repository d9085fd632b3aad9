"""What the jobs store besides the table they return: champions, quarantined rows, cohort models, attributions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortlens.models import learners as L
from cohortlens.models.persona import Task, fit_persona
from cohortlens.operators.snapshot import validate_survey
from cohortlens.plans import cohort_models, importance, modeling as MD, scorecards

from conftest import assert_same, duck, sf_dir


def test_champions_are_stored(spark, tmp_path):
    found = scorecards.select_champion(spark, sf_dir("sf0.001"), str(tmp_path)).collect()
    assert found and spark.read.json(f"{tmp_path}/champion").count() == len(found)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_held_out_people_with_their_features(spark, scale):
    assert_same(scorecards.holdout_with_truth(spark, sf_dir(scale)), duck(sf_dir(scale)), scorecards.HOLDOUT_WITH_TRUTH_SQL)


def test_a_country_of_white_space_is_missing(spark):
    survey = spark.read.parquet(f"{sf_dir('sf0.001')}/hcp_survey.parquet").dropDuplicates(["hcp_id"]).limit(3)
    good, bad = validate_survey(survey.withColumn("country", F.lit("\t \n")))
    assert good.count() == 0 and {r.reason for r in bad.collect()} == {"missing country"}


def test_new_cohorts_are_scored_by_the_saved_model(spark, tmp_path):
    rows = cohort_models.score_new_cohorts(spark, sf_dir("sf0.01"), str(tmp_path)).collect()
    raw = spark.read.parquet(f"{sf_dir('sf0.01')}/cohort_survey.parquet")
    newest = raw.where(F.col("panel_wave") == raw.agg(F.max("panel_wave")).first()[0]).select("specialty_cdv2", "country").distinct()
    assert {(r.specialty, r.country) for r in rows} == {tuple(r) for r in newest.collect()} and len(rows) == newest.count()
    assert all(math.isclose(r.p_1 + r.p_2 + r.p_3, 1, abs_tol=1e-9) for r in rows)
    # Neither a cohort's shares nor a new specialty hinder its scores.
    unseen = raw.limit(1).withColumns({"specialty_cdv2": F.lit("Unheard Of"), "adoption_profile_cohort_1_early_adopter": F.lit(None).cast("double")})
    assert cohort_models.score_cohorts(spark, f"{tmp_path}/saved", unseen).first().p_1 > 0
    with pytest.raises(ValueError, match="lacks model features"):
        cohort_models.score_cohorts(spark, f"{tmp_path}/saved", raw.drop(*[c for c in raw.columns if c.endswith("_base_count_userid")]))


def test_a_model_of_two_classes_is_refused(spark, tmp_path):
    _, prep, rows = MD.cohort_training(spark, sf_dir("sf0.001"))
    task = Task("soft", "cohort_id", ["low", "high"], prep.feature_columns[:3], [], shares=prep.share_columns[:2])
    cohort_models.save_cohort_model(spark, prep, fit_persona(task, rows, L.SoftForest(trees=2)), str(tmp_path))
    with pytest.raises(ValueError, match="3 classes"):
        cohort_models.load_cohort_model(spark, str(tmp_path))


def test_attributions_add_up_to_the_margins(spark, tmp_path):
    found = importance.attribution_table(spark, sf_dir("sf0.001"), str(tmp_path))
    sums = found.groupBy("mode", "id", "class_name", "margin", "base_value").agg(F.sum("value").alias("total"))
    assert sums.agg(F.max(F.abs(F.col("base_value") + F.col("total") - F.col("margin")))).first()[0] < 1e-6
    assert found.groupBy("mode", "class_name").agg(F.countDistinct("base_value").alias("n")).where("n > 1").count() == 0
    assert {r.split for r in found.select("split").distinct().collect()} == {"train", "valid", "test"}
