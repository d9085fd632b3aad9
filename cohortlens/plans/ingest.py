"""Ingest jobs: the population snapshot, batch-wise delivery upserts, survey validation,
specialty mapping and the feature check that guards scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators import snapshot as SN
from cohortlens.session import job_dir
from cohortlens.sources.batches import BATCH, newest_per_key, read_batches, write_batches
from cohortlens.sources.tables import as_stored, load, write_table

SURVEY_NON_FEATURES = {"hcp_id", "country", "specialty", "surveyed_at", "adoption_profile", "digital_profile"}


def ingest_population_snapshot(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest delivery per HCP with training column names, written as the snapshot table
    and read back from it."""
    snap = SN.population_snapshot(load(spark, base_dir, "hcp_population"))
    path = out_dir or job_dir(spark, "population_snapshot")
    write_table(snap, path)
    return spark.read.parquet(path)


def ingest_survey(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated survey rows, one per HCP; bad rows go to ``<out>/quarantine`` with a reason."""
    good, bad = SN.validate_survey(load(spark, base_dir, "hcp_survey"))
    path = out_dir or job_dir(spark, "survey")
    write_table(bad, f"{path}/quarantine")
    write_table(good, f"{path}/clean")
    return spark.read.parquet(f"{path}/clean")


def map_specialties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapped specialty of each population HCP through the lookup (null when unmapped)."""
    rows = load(spark, base_dir, "hcp_population").select("hcp_key", "spec_desc", "load_ts")
    snap = SN.latest_per_key(rows).withColumnRenamed("hcp_key", "hcp_id")
    return SN.map_specialties(snap, load(spark, base_dir, "specialty_map"))


def survey_features(spark: SparkSession, base_dir: str) -> list[str]:
    """Model features of the survey: every column but ids, keys and targets."""
    return [c for c in load(spark, base_dir, "hcp_survey").columns if c not in SURVEY_NON_FEATURES]


def feature_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which survey features the renamed population table carries."""
    pop_cols = SN.to_training_names(as_stored(spark, base_dir, "hcp_population")).columns
    rows = SN.feature_mismatch(survey_features(spark, base_dir), pop_cols)
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("present", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------- delivery upserts

MERGE_COLUMNS = ["hcp_key", "load_ts", "source_batch", "country_name"]
MERGED_SCHEMA = "hcp_key bigint, load_ts timestamp, source_batch string, country_name string, _batch string"


def applied_deliveries(spark: SparkSession, target: str) -> set[str]:
    """Names of the deliveries that ``target`` holds."""
    return {r[0] or "" for r in read_batches(spark, target, MERGED_SCHEMA).select(BATCH).distinct().collect()}


def apply_deliveries(deliveries: DataFrame, target: str, max_batches: int | None = None) -> int:
    """Add the deliveries that ``target`` lacks, in ascending order of ``source_batch``, all in one
    scan; returns their number. Only the names of deliveries reach the driver."""
    named = deliveries.select(*MERGE_COLUMNS, F.coalesce("source_batch", F.lit("")).alias(BATCH))
    given = {r[0] for r in named.select(BATCH).distinct().collect()}
    pending = sorted(given - applied_deliveries(deliveries.sparkSession, target))[:max_batches]
    if pending:
        write_batches(named.filter(F.col(BATCH).isin(pending)), target)
    return len(pending)


def merged_population(spark: SparkSession, target: str) -> DataFrame:
    """The latest row of each HCP over the applied deliveries; of equal ``load_ts`` the earlier
    delivery's row stays."""
    return newest_per_key(read_batches(spark, target, MERGED_SCHEMA), "hcp_key", "load_ts").select(*MERGE_COLUMNS)


def merge_population_deliveries(spark: SparkSession, base_dir: str, target: str | None = None,
                                max_batches: int | None = None) -> DataFrame:
    """Upsert every population delivery, in batch order, into a table keyed by ``hcp_key``.
    A run that was stopped goes on with the deliveries that the table lacks."""
    target = target or job_dir(spark, "population_merge")
    apply_deliveries(load(spark, base_dir, "hcp_population"), target, max_batches)
    return merged_population(spark, target)


_SNAPSHOT = """(SELECT * EXCLUDE (rn) FROM (
   SELECT *, ROW_NUMBER() OVER (PARTITION BY hcp_key ORDER BY load_ts DESC) AS rn
   FROM (SELECT DISTINCT * FROM hcp_population)) WHERE rn = 1)"""

MAP_SPECIALTIES_SQL = f"""
SELECT s.hcp_key AS hcp_id, s.spec_desc, m.mapped_specialty
FROM {_SNAPSHOT} s LEFT JOIN (SELECT * FROM specialty_map WHERE is_active) m ON m.raw_specialty = trim(s.spec_desc)
"""

FEATURE_MISMATCH_SQL = """
WITH s AS (SELECT column_name AS feature FROM (DESCRIBE hcp_survey)
           WHERE column_name NOT IN ('hcp_id', 'country', 'specialty', 'surveyed_at', 'adoption_profile',
                                     'digital_profile')),
p AS (SELECT CASE column_name WHEN 'hcp_key' THEN 'hcp_id' WHEN 'country_name' THEN 'country'
                              WHEN 'spec_desc' THEN 'specialty' ELSE column_name END AS c
      FROM (DESCRIBE hcp_population))
SELECT feature, feature IN (SELECT c FROM p) AS present FROM s
"""
