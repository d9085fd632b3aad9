"""Physical plans of population-sized queries: the scan reads only the needed columns,
and scoring adds no shuffle beyond the one that builds the snapshot."""

from __future__ import annotations

import contextlib
import io

import pytest

from cohortlens.models.persona import fit_persona
from cohortlens.plans import ingest, modeling, survey

from conftest import sf_dir


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _population_schemas(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if line.startswith("ReadSchema") and "hcp_key" in line]


@pytest.mark.parametrize("fn", [ingest.map_specialties, survey.ordinal_encode, survey.align_categories,
                                survey.target_encode], ids=lambda f: f.__name__)
def test_population_scan_is_pruned(spark, fn):
    schemas = _population_schemas(_formatted(fn(spark, sf_dir("sf0.01"))))
    assert schemas and all("call_notes" not in s and "email_open_rate" not in s for s in schemas)


def test_scoring_reads_model_inputs_and_does_not_shuffle(spark):
    base = sf_dir("sf0.01")
    v = modeling.training_survey(spark, base)
    model = fit_persona(modeling.survey_task(v), v, modeling.subsampled_forest())
    plan = _formatted(model.score(modeling.population(spark, base, modeling.model_inputs(model)), ["hcp_id"]))
    schemas = _population_schemas(plan)
    assert schemas and all("call_notes" not in s for s in schemas)
    # One exchange: the latest-delivery aggregate of the snapshot.
    exchanges = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning")
                 or line.startswith("Arguments: rangepartitioning") or line.startswith("Arguments: SinglePartition")]
    assert len(exchanges) == 1 and "hcp_key" in exchanges[0]
