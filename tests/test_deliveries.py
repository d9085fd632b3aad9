"""Deliveries that lack a feature, lie in folders of part files, or were stopped half way."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import snapshot
from cohortlens.plans import ingest, modeling, scorecards
from cohortlens.streaming import latest
from conftest import sf_dir


def test_absent_feature_is_reported_and_stops_scoring(spark, tmp_path):
    given = sf_dir("sf0.001")
    spark.read.parquet(f"{given}/hcp_population.parquet").drop("erx_share").write.parquet(f"{tmp_path}/hcp_population.parquet")
    os.symlink(f"{given}/hcp_survey.parquet", tmp_path / "hcp_survey.parquet")
    present = {r.feature: r.present for r in ingest.feature_mismatch(spark, str(tmp_path)).collect()}
    assert not present.pop("erx_share") and all(present.values())
    with pytest.raises(ValueError, match="erx_share"):
        modeling.score_population(spark, str(tmp_path))


def test_streams_read_folders_of_part_files(spark, tmp_path):
    for name in ("hcp_population", "prediction_log"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    keys = spark.read.parquet(f"{tmp_path}/hcp_population.parquet").select("hcp_key").distinct().count()
    assert latest.population_latest_query(spark, str(tmp_path)).count() == keys
    counts = latest.label_distribution_query(spark, str(tmp_path)).select("run_id", "model_name", "label", "percent")
    batch = scorecards.label_distribution(spark, str(tmp_path))
    assert counts.count() == batch.count() > 0


def test_half_written_delivery_is_applied_again(spark, tmp_path):
    rows = spark.createDataFrame([(1, datetime(2025, 1, 1), "a", "Aldoria"), (1, datetime(2025, 1, 2), "b", "Aldoria")],
                                 "hcp_key long, load_ts timestamp, source_batch string, country_name string")
    target = str(tmp_path / "t")
    ingest.apply_deliveries(rows, target, max_batches=1)
    staged = tmp_path / "t" / ".spark-staging-made-up" / "_batch=b"
    staged.mkdir(parents=True)
    (staged / "part-0.parquet").write_bytes(b"made up: half a file")
    assert ingest.applied_deliveries(spark, target) == {"a"}
    assert ingest.apply_deliveries(rows, target) == 1
    assert [r.source_batch for r in ingest.merged_population(spark, target).collect()] == ["b"]


def test_specialties_match_without_surrounding_white_space(spark):
    people = spark.createDataFrame([(1, "\tCardiology \n"), (2, "cardiology")], "hcp_id long, spec_desc string")
    lookup = spark.createDataFrame([("Cardiology", "Heart", True)],
                                   "raw_specialty string, mapped_specialty string, is_active boolean")
    found = snapshot.map_specialties(people, lookup).orderBy("hcp_id").select(F.col("mapped_specialty")).collect()
    assert [r[0] for r in found] == ["Heart", None]


def test_unlabelled_predictions_are_dropped_in_the_scan(spark):
    plan = scorecards.classification_metrics(spark, sf_dir("sf0.001"))._jdf.queryExecution().toString()
    assert "IsNotNull(y_true)" in plan.split("PushedFilters:")[1]
