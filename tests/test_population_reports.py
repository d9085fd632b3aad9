"""Drift between survey and population, and persona reports of the scored population."""

import math

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import drift
from cohortlens.plans import market, modeling, survey
from conftest import assert_same, duck, sf_dir

# The rows of each HCP's latest delivery.
CURRENT = """(SELECT DISTINCT * FROM hcp_population p
              WHERE load_ts = (SELECT max(load_ts) FROM hcp_population q WHERE q.hcp_key = p.hcp_key))"""


def _column(con, name: str, table: str) -> list:
    return [r[0] for r in con.execute(f"SELECT {name} FROM {table}").fetchall()]


def _known(values: list) -> list:
    if any(isinstance(v, str) for v in values):
        values = [v.strip().lower() or None if v is not None else None for v in values]
    return [v for v in values if v is not None and v == v]


def _plain_drift(a: list, b: list) -> float:
    values = set(a) | set(b)
    if isinstance(a[0], str):
        return sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in values) / 2
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in values)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drift_follows_its_definition(spark, scale):
    con = duck(sf_dir(scale))
    found = {r.feature: r for r in survey.feature_drift(spark, sf_dir(scale)).collect()}
    assert len(found) == 12
    delivered = {"country": "country_name", "specialty": "spec_desc"}
    for feature, row in found.items():
        surveyed = _column(con, feature, "(SELECT DISTINCT * FROM hcp_survey)")
        current = _column(con, delivered.get(feature, feature), CURRENT)
        a, b = _known(surveyed), _known(current)
        assert (row.survey_rows, row.population_rows) == (len(a), len(b))
        assert row.survey_missing == pytest.approx(1 - len(a) / len(surveyed))
        assert row.population_missing == pytest.approx(1 - len(b) / len(current))
        assert row.drift == pytest.approx(_plain_drift(a, b))


def test_drift_of_disjoint_equal_and_absent_values(spark):
    rows = spark.createDataFrame(
        [(True, " A", "x", 1.0, None), (True, "a ", "x", 2.0, 1.0), (False, "b", "X", 1.0, math.nan), (False, "", "x", 2.0, None)],
        "in_survey boolean, apart string, same string, number double, absent double")
    found = drift.feature_drift(drift.value_counts(rows, ["apart", "same"], ["number", "absent"]))
    assert {r.feature: r.drift for r in found.collect()} == {"apart": 1.0, "same": 0.0, "number": 0.0, "absent": None}


def test_persona_report_covers_every_hcp(spark, tmp_path):
    base = sf_dir("sf0.001")
    report = modeling.population_persona_report(spark, base, out_dir=str(tmp_path / "report")).collect()
    counts = {}
    for r in report:
        counts.setdefault((r.source, r.country), []).append(r)
    for rows in counts.values():
        assert len(rows) == 3 and sum(r.percent for r in rows) == pytest.approx(100)
    keys = duck(base).execute("SELECT count(DISTINCT hcp_key) FROM hcp_population").fetchone()[0]
    assert sum(r.hcp_count for r in counts["population", "All"]) == keys
    test = spark.read.parquet(str(tmp_path / "report" / "test_scores"))
    assert sum(r.hcp_count for r in counts["test", "All"]) == test.count()


def test_persona_counts_include_zeros_and_hcps_without_country(spark):
    scored = spark.createDataFrame([("Aldoria", "a"), (None, "b")], "country string, prediction string")
    found = {tuple(r) for r in modeling.persona_counts(scored, ["a", "b"]).collect()}
    assert found == {("Aldoria", "a", 1, 100.0), ("Aldoria", "b", 0, 0.0), ("All", "a", 1, 50.0), ("All", "b", 1, 50.0)}
    assert modeling.persona_counts(scored.limit(0), ["a", "b"]).filter(F.col("hcp_count") > 0).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_market_shares_weigh_specialties_as_the_market_does(spark, scale):
    assert_same(market.market_persona_shares(spark, sf_dir(scale)), duck(sf_dir(scale)), market.MARKET_PERSONA_SHARES_SQL)
