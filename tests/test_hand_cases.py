"""Hand-worked cases for metrics, encoders and splits on small tables built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.expressions import group_from_id, sanitize_name
from cohortlens.operators import distributions as D
from cohortlens.operators import metrics as M
from cohortlens.operators.encode import fit_ordinal
from cohortlens.operators.split import split_quotas, stratified_split

def approx(v):
    return pytest.approx(v, abs=1e-6)


def _labels(spark, truth, pred):
    return spark.createDataFrame([(i, t, p) for i, (t, p) in enumerate(zip(truth, pred))], "id int, y_true string, y_pred string")


def test_classification_metrics_worked_case(spark):
    m = M.classification_metrics(_labels(spark, "aaabbc", "aabbcc"), []).first()
    assert m["accuracy"] == approx(0.666667)
    assert m["precision"] == approx(0.75)
    assert m["recall"] == approx(0.666667)
    assert m["f1"] == approx(0.677778)
    assert m["gmean_f1"] == approx(0.643660)


def test_gmean_zero_and_truth_only_classes(spark):
    assert M.gmean_f1(_labels(spark, "ab", "aa"), []).first()[0] == 0.0
    assert M.gmean_f1(_labels(spark, "aa", "ab"), []).first()[0] == approx(0.666667)


def test_soft_metrics_worked_case(spark):
    rows = [(0.5, 0.5, 0.0, 0.5, 0.25, 0.25), (0.0, 0.0, 1.0, 0.25, 0.25, 0.5)]
    df = spark.createDataFrame(rows, "y1 double, y2 double, y3 double, p1 double, p2 double, p3 double")
    out = {r["profile"]: r for r in M.soft_metrics(df, [], ["y1", "y2", "y3"], ["p1", "p2", "p3"]).collect()}
    assert [out[k]["mae"] for k in "123"] == [approx(0.125), approx(0.25), approx(0.375)]
    assert [out[k]["mse"] for k in "123"] == [approx(0.03125), approx(0.0625), approx(0.15625)]
    assert [out[k]["r2"] for k in "123"] == [approx(0.5), approx(0.0), approx(0.375)]
    assert out["All Profiles"]["log_loss"] == approx(0.866434)
    assert out["1"]["log_loss"] is None


def test_log_loss_clips_zero_probability(spark):
    df = spark.createDataFrame([(1.0, 0.0, 0.0, 0.0, 1.0, 0.0)], "y1 double, y2 double, y3 double, p1 double, "
                                                                 "p2 double, p3 double")
    assert M.soft_log_loss(df, [], ["y1", "y2", "y3"], ["p1", "p2", "p3"]).first()["log_loss"] == approx(34.538776)


def test_share_distribution_is_mean_of_group_means(spark):
    df = spark.createDataFrame([("A", 0.2), ("A", 0.4), ("B", 0.9)], "g string, p double")
    by = D.share_distribution_by_group(df.withColumn("k", F.lit(1)), ["k"], "g", ["p"])
    assert {r["g"]: r["mean_1"] for r in by.collect()} == {"A": approx(0.3), "B": approx(0.9)}
    assert D.share_distribution(by, ["k"], 1).first()["percent"] == approx(60.0)


def test_ordinal_codes(spark):
    train = spark.createDataFrame([("b",), ("a",), (None,)], "v string")
    enc = fit_ordinal(train, "v")
    test = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z"), (4, None)], "i int, v string")
    assert [r[0] for r in test.orderBy("i").select(enc.encode()).collect()] == [0, 1, -1, -2]


def test_names_and_ids(spark):
    assert sanitize_name("Specialty (CDV2)_Ear & Nose") == "Specialty_CDV2_Ear_Nose"
    assert sanitize_name("Portal Usage %") == "Portal_Usage_"
    df = spark.createDataFrame([("BUILDING-0_NATION_1",), ("plain",)], "id string")
    assert [r[0] for r in df.select(group_from_id("id")).collect()] == ["NATION_1", None]


def test_split_quotas_keep_single_row_in_train(spark):
    rows = [(i, "s10") for i in range(10)] + [(100 + i, "s5") for i in range(5)] + [(200, "s1")]
    df = spark.createDataFrame(rows, "id int, s string")
    quotas = {r["s"]: r["quota"] for r in split_quotas(df, "s", 0.2).collect()}
    assert sum(quotas.values()) == 4 and quotas["s1"] == 0
    tagged = stratified_split(df, "id", "s", 0.2, 42)
    assert tagged.filter("split = 'test'").count() == 4
    assert tagged.filter("id = 200").first()["split"] == "train"
