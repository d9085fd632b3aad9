"""Readers and writers for the project's tables.

Every input table has a declared schema, so scans never infer types and the
Parquet reader can prune columns and push filters from the first job on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NUMERIC_FEATURES = [
    ("years_in_practice", T.DoubleType()),
    ("patient_volume", T.DoubleType()),
    ("rep_visits_12m", T.LongType()),
    ("email_open_rate", T.DoubleType()),
    ("webinar_count", T.LongType()),
    ("portal_logins_90d", T.LongType()),
    ("erx_share", T.DoubleType()),
    ("remote_consult_share", T.DoubleType()),
]

# The eight numeric HCP features, in the order the survey and population tables carry them.
NUMERIC_FEATURES = [name for name, _ in _NUMERIC_FEATURES]
# Categorical HCP features used by the models.
CATEGORICAL_FEATURES = ["practice_setting", "channel_pref"]


def _fields(*pairs):
    return [T.StructField(name, dtype, True) for name, dtype in pairs]


POPULATION_SCHEMA = T.StructType(
    _fields(("hcp_key", T.LongType()), ("country_name", T.StringType()), ("spec_desc", T.StringType()),
            ("practice_setting", T.StringType()), ("channel_pref", T.StringType()))
    + _fields(*_NUMERIC_FEATURES)
    + _fields(("call_notes", T.StringType()), ("load_ts", T.TimestampType()), ("source_batch", T.StringType()))
)

SURVEY_SCHEMA = T.StructType(
    _fields(("hcp_id", T.LongType()), ("country", T.StringType()), ("specialty", T.StringType()),
            ("practice_setting", T.StringType()), ("channel_pref", T.StringType()))
    + _fields(*_NUMERIC_FEATURES)
    + _fields(("adoption_profile", T.StringType()), ("digital_profile", T.StringType()),
              ("surveyed_at", T.TimestampType()))
)

SPECIALTY_MAP_SCHEMA = T.StructType(
    _fields(("raw_specialty", T.StringType()), ("mapped_specialty", T.StringType()), ("is_active", T.BooleanType()))
)

PREDICTION_LOG_SCHEMA = T.StructType(
    _fields(("run_id", T.StringType()), ("target", T.StringType()), ("model_name", T.StringType()),
            ("split", T.StringType()), ("hcp_id", T.LongType()), ("country", T.StringType()),
            ("y_true", T.StringType()), ("y_pred", T.StringType()), ("proba", T.ArrayType(T.DoubleType())),
            ("scored_at", T.TimestampType()))
)

COHORT_PREDICTION_LOG_SCHEMA = T.StructType(
    _fields(("run_id", T.StringType()), ("target", T.StringType()), ("model_name", T.StringType()),
            ("split", T.StringType()), ("cohort_id", T.StringType()), ("country", T.StringType()),
            ("true_share_1", T.DoubleType()), ("true_share_2", T.DoubleType()), ("true_share_3", T.DoubleType()),
            ("prob_1", T.DoubleType()), ("prob_2", T.DoubleType()), ("prob_3", T.DoubleType()))
)

SEARCH_TRIALS_SCHEMA = T.StructType(
    _fields(("run_id", T.StringType()), ("mode", T.StringType()), ("search", T.StringType()),
            ("outer_fold", T.IntegerType()), ("trial_number", T.IntegerType()),
            ("models", T.ArrayType(T.StringType())), ("n_features", T.IntegerType()),
            ("params", T.MapType(T.StringType(), T.StringType())), ("objective", T.DoubleType()),
            ("state", T.StringType()), ("started_at", T.TimestampType()), ("finished_at", T.TimestampType()))
)

FOLD_METRICS_SCHEMA = T.StructType(
    _fields(("run_id", T.StringType()), ("mode", T.StringType()), ("outer_fold", T.IntegerType()),
            ("dataset", T.StringType()), ("country", T.StringType()), ("metric", T.StringType()),
            ("value", T.DoubleType()), ("sample_size", T.LongType()))
)

SINGLE_CV_METRICS_SCHEMA = T.StructType(
    _fields(("run_id", T.StringType()), ("mode", T.StringType()), ("split", T.StringType()),
            ("fold", T.IntegerType()), ("country", T.StringType()), ("metric", T.StringType()),
            ("value", T.DoubleType()), ("sample_size", T.LongType()))
)

# Declared schemas of the input tables. The cohort survey carries a varying set of
# feature columns, so it is read with the schema stored in its files.
SCHEMAS: dict[str, T.StructType | None] = {
    "hcp_population": POPULATION_SCHEMA,
    "hcp_survey": SURVEY_SCHEMA,
    "specialty_map": SPECIALTY_MAP_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "cohort_prediction_log": COHORT_PREDICTION_LOG_SCHEMA,
    "search_trials": SEARCH_TRIALS_SCHEMA,
    "fold_metrics": FOLD_METRICS_SCHEMA,
    "single_cv_metrics": SINGLE_CV_METRICS_SCHEMA,
    "cohort_survey": None,
}


def read_table(spark: SparkSession, path: str, fmt: str | None = None,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV (with header), Parquet or JSON table; the format defaults to the extension.

    An unknown format is a ``ValueError``.
    """
    fmt = (fmt or os.path.splitext(path.rstrip("/"))[1].lstrip(".")).lower()
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", True).option("inferSchema", schema is None).csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported table format {fmt!r} for {path}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write a table, replacing what is at ``path``; CSV gets a header row."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unsupported table format {fmt!r}")
    return path


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the project's input tables from ``base_dir`` with its declared schema."""
    return read_table(spark, f"{base_dir.rstrip('/')}/{name}.parquet", "parquet", SCHEMAS.get(name))


def as_stored(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table with the columns that its files have, which may lack declared ones."""
    return read_table(spark, f"{base_dir.rstrip('/')}/{name}.parquet", "parquet")
