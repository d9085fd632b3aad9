"""Properties of splits, folds and bootstrap draws on the labelled survey: exact sizes,
disjointness, and independence from partitioning."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.split import stratum_key
from cohortlens.plans import survey

from conftest import sf_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_split_is_complete_and_independent_of_partitioning(spark):
    base = sf_dir("sf0.01")
    a = survey.stratified_split(spark, base)
    v = survey.survey(spark, base)
    assert a.count() == v.count() == a.select("hcp_id").distinct().count()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = survey.stratified_split(spark, base)
        assert _rows(a) == _rows(b)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    n = v.count()
    assert a.filter(F.col("split") == "test").count() <= -(-n // 5)


def test_three_way_split_shares(spark):
    out = survey.three_way_split(spark, sf_dir("sf0.01"))
    counts = dict(out.groupBy("split").count().collect())
    total = sum(counts.values())
    assert set(counts) == {"train", "valid", "test"}
    assert abs(counts["test"] / total - 0.2) < 0.03
    assert abs(counts["valid"] / total - 0.16) < 0.03


def test_fold_sizes_per_class(spark):
    folds = survey.stratified_folds(spark, sf_dir("sf0.01"))
    per = folds.groupBy("label", "fold").count().collect()
    by_label: dict[str, list[int]] = {}
    for r in per:
        by_label.setdefault(r["label"], []).append(r["count"])
    for sizes in by_label.values():
        assert max(sizes) - min(sizes) <= 1


def test_balanced_sample_draws_minority_size_per_class(spark):
    base = sf_dir("sf0.01")
    draws = survey.balanced_sample(spark, base)
    m = survey.survey(spark, base).groupBy("adoption_profile").count().agg(F.min("count")).first()[0]
    counts = dict(draws.groupBy("label").count().collect())
    assert set(counts.values()) == {m}
    assert _rows(draws) == _rows(survey.balanced_sample(spark, base))


def _brute_quotas(sizes: dict[str, int], share: Fraction) -> dict[str, int]:
    """The quota rule written out directly: floors, then the remaining slots one each by
    largest fractional part (ties by stratum name), never a stratum's last row."""
    quota = {s: min((n * share.numerator) // share.denominator, n - 1) for s, n in sizes.items()}
    extra = -(-sum(sizes.values()) * share.numerator // share.denominator) - sum(quota.values())
    order = sorted(sizes, key=lambda s: (-((sizes[s] * share.numerator) % share.denominator), s.encode()))
    for s in order:
        if extra <= 0:
            break
        if quota[s] < sizes[s] - 1:
            quota[s] += 1
            extra -= 1
    return quota


def _per_stratum(spark, base, split_df):
    strata = survey.survey(spark, base).select("hcp_id", stratum_key("adoption_profile").alias("s"))
    rows = split_df.join(strata, "hcp_id").groupBy("s", "split").count().collect()
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["s"], {})[r["split"]] = r["count"]
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_quotas_match_the_rule_exactly(spark, scale):
    base = sf_dir(scale)
    got = _per_stratum(spark, base, survey.stratified_split(spark, base))
    sizes = {s: sum(c.values()) for s, c in got.items()}
    want = _brute_quotas(sizes, Fraction(1, 5))
    assert {s: c.get("test", 0) for s, c in got.items()} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_three_way_quotas_match_the_rule_exactly(spark, scale):
    base = sf_dir(scale)
    got = _per_stratum(spark, base, survey.three_way_split(spark, base))
    sizes = {s: sum(c.values()) for s, c in got.items()}
    test_q = _brute_quotas(sizes, Fraction(1, 5))
    valid_q = _brute_quotas({s: n - test_q[s] for s, n in sizes.items()}, Fraction(1, 5))
    assert {s: c.get("test", 0) for s, c in got.items()} == test_q
    assert {s: c.get("valid", 0) for s, c in got.items()} == valid_q


def test_three_way_split_is_independent_of_partitioning(spark):
    base = sf_dir("sf0.01")
    a = _rows(survey.three_way_split(spark, base))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert a == _rows(survey.three_way_split(spark, base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
