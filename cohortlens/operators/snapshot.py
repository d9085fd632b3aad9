"""Ingest of delivered population rows and of labelled survey rows.

The population arrives as deliveries in which an HCP can appear again with newer values
and rows can be exact copies. The current snapshot keeps, per HCP, the row with the
latest ``load_ts``. It is computed as one hash aggregate (``max_by`` over a struct of the
row), so copies of a hot key collapse in the map-side partial aggregate instead of
landing in one sorted window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.expressions import nan_to_null
from cohortlens.sources.tables import NUMERIC_FEATURES

# Population column names and the names the training tables use for them.
POPULATION_RENAMES = {"hcp_key": "hcp_id", "country_name": "country", "spec_desc": "specialty"}

SNAPSHOT_COLUMNS = ["hcp_id", "country", "specialty", "practice_setting", "channel_pref", *NUMERIC_FEATURES,
                    "call_notes", "load_ts", "source_batch"]

# Valid class names of each persona target, in the order the profile lists them.
PROFILE_CLASSES = {
    "adoption_profile": ["Early Adopter", "Mainstream", "Late Adopter"],
    "digital_profile": ["Digital Pioneer", "Hybrid Engager", "Traditionalist"],
}

SURVEY_KEY = ["hcp_id"]
PREDICTION_LOG_KEY = ["run_id", "model_name", "split", "hcp_id"]
COHORT_KEY = ["specialty_cdv2", "country"]
TRIAL_KEY = ["run_id", "outer_fold", "trial_number"]


def distinct_by(df: DataFrame, key: list[str]) -> DataFrame:
    """Count exact copies once, for tables whose rows equal on ``key`` are copies.

    Deduplicating on the key rather than on every column hashes less and leaves the
    result partitioned by the key, which later joins and aggregates on it reuse.
    """
    return df.dropDuplicates(key)


def latest_per_key(df: DataFrame, key: str = "hcp_key", order: str = "load_ts") -> DataFrame:
    """Per ``key`` the row with the greatest ``order`` (ties between distinct rows: any one)."""
    others = [c for c in df.columns if c != key]
    return (df.groupBy(key)
              .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.col(order)).alias("_row"))
              .select(key, *[F.col(f"_row.`{c}`").alias(c) for c in others]))


def to_training_names(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename population columns to training names; names absent from ``df`` are ignored."""
    renames = {k: v for k, v in (renames or POPULATION_RENAMES).items() if k in df.columns}
    return df.withColumnsRenamed(renames)


def population_snapshot(population: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current population: one row per HCP with training column names, NaN as NULL.

    ``columns`` (training names) limits the snapshot to ``hcp_id`` and those columns. They
    are selected before the latest-row aggregate, so the scan reads only them (and
    ``load_ts``) instead of every column, long notes included."""
    wanted = SNAPSHOT_COLUMNS if columns is None else list(dict.fromkeys(["hcp_id", *columns]))
    raw_names = {v: k for k, v in POPULATION_RENAMES.items()}
    raw = list(dict.fromkeys(["hcp_key", *[raw_names.get(c, c) for c in wanted], "load_ts"]))
    latest = latest_per_key(population.select(*raw), "hcp_key", "load_ts")
    renamed = to_training_names(latest)
    types = dict(renamed.dtypes)
    cleaned = renamed.withColumns({c: nan_to_null(c) for c in NUMERIC_FEATURES
                                   if c in types and types[c] == "double"})
    return cleaned.select(*wanted)


def survey_rows(survey: DataFrame) -> DataFrame:
    """Labelled HCPs, one row per ``hcp_id`` (exact copies counted once), NaN as NULL."""
    dedup = distinct_by(survey, SURVEY_KEY)
    return dedup.withColumns({c: nan_to_null(c) for c in NUMERIC_FEATURES if dict(dedup.dtypes)[c] == "double"})


def validate_survey(survey: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split survey rows into clean training rows and quarantined rows with a reason.

    A row is bad when its ``hcp_id`` appears in more than one distinct row, when a
    profile is not one of its valid classes (exact match), or when the country is null or
    blank. Returns ``(good, quarantine)``; their distinct rows together are all distinct
    input rows.
    """
    distinct_rows = survey.dropDuplicates()
    per_id = distinct_rows.groupBy("hcp_id").agg(F.count(F.lit(1)).alias("_versions"))
    checked = distinct_rows.join(per_id, "hcp_id", "left")
    reason = (F.when(F.col("_versions") > 1, F.lit("conflicting rows for hcp_id"))
               .when(~F.coalesce(F.col("adoption_profile").isin(*PROFILE_CLASSES["adoption_profile"]), F.lit(False)),
                     F.lit("invalid adoption_profile"))
               .when(~F.coalesce(F.col("digital_profile").isin(*PROFILE_CLASSES["digital_profile"]), F.lit(False)),
                     F.lit("invalid digital_profile"))
               .when(F.col("country").isNull() | (F.regexp_replace("country", r"^\s+|\s+$", "") == ""), F.lit("missing country")))
    tagged = checked.withColumn("reason", reason).drop("_versions")
    good = (tagged.filter(F.col("reason").isNull()).drop("reason")
                  .withColumns({c: nan_to_null(c) for c in NUMERIC_FEATURES if dict(survey.dtypes)[c] == "double"}))
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return good.select(*survey.columns), quarantine


def map_specialties(snapshot: DataFrame, specialty_map: DataFrame) -> DataFrame:
    """Attach the mapped specialty through the lookup table (case-sensitive match on active
    rows, without surrounding white space)."""
    lookup = (specialty_map.filter(F.col("is_active"))
                           .select(F.col("raw_specialty").alias("_raw"), "mapped_specialty"))
    keyed = snapshot.withColumn("_raw", F.regexp_replace("spec_desc", r"^\s+|\s+$", ""))
    return (keyed.join(lookup, "_raw", "left")
                 .select(F.col("hcp_id"), F.col("spec_desc"), F.col("mapped_specialty")))


def feature_mismatch(features: list[str], table_columns: list[str]) -> list[tuple[str, bool]]:
    """Which model features a table carries (exact names)."""
    present = set(table_columns)
    return [(f, f in present) for f in features]


def require_features(table_columns: list[str], features: list[str]) -> None:
    """Refuse to score a table that lacks any model feature."""
    missing = [f for f, ok in feature_mismatch(features, table_columns) if not ok]
    if missing:
        raise ValueError(f"table lacks model features: {missing}")
