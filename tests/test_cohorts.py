"""Cohorts built from survey rows."""

import math

import pytest
from cohortlens.plans import survey
from cohortlens.sources.tables import SURVEY_SCHEMA


def test_spellings_are_one_cohort_and_missing_values_do_not_count(spark, tmp_path):
    def row(key, country, specialty, patients, label):
        values = dict.fromkeys(SURVEY_SCHEMA.names) | {
            "hcp_id": key, "country": country, "specialty": specialty, "patient_volume": patients,
            "adoption_profile": label, "digital_profile": "Traditionalist"}
        return tuple(values.values())

    rows = [row(1, "Aldoria", "Cardiology", 10.0, "Mainstream"), row(1, "Aldoria", "Cardiology", 10.0, "Mainstream"),
            row(2, " ALDORIA\t", "cardiology ", math.nan, "Early Adopter"), row(3, "Aldoria", " ", 5.0, "Mainstream"),
            row(4, "Aldoria", None, 5.0, "Mainstream")]
    spark.createDataFrame(rows, SURVEY_SCHEMA).write.parquet(f"{tmp_path}/hcp_survey.parquet")
    found = survey.build_cohorts(spark, str(tmp_path)).collect()
    assert [(r.specialty_cdv2, r.country, r.respondent_count) for r in found] == [("cardiology", "aldoria", 2)]
    assert found[0].adoption_profile_cohort_1_early_adopter == pytest.approx(0.5)
    assert found[0].patient_volume == 10.0 and found[0].erx_share is None
    assert found[0].digital_profile_cohort_3_traditionalist == 1.0
