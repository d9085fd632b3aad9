"""Trial logs of model searches: best trial per search and the de-duplicated history that
a restarted search resumes from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.snapshot import TRIAL_KEY, distinct_by

SEARCH_KEY = ["run_id", "outer_fold"]


def trial_history(trials: DataFrame) -> DataFrame:
    """One row per (run, outer fold, trial number) with its run duration in seconds."""
    dedup = distinct_by(trials, TRIAL_KEY)
    duration = (F.unix_micros(F.col("finished_at")) - F.unix_micros(F.col("started_at"))) / 1e6
    return dedup.select(*TRIAL_KEY, "state", "objective", "models", "started_at", "finished_at",
                        F.when(F.col("finished_at").isNotNull(), duration).alias("duration_s"))


def best_trial(trials: DataFrame) -> DataFrame:
    """The best COMPLETE trial of each search as (parameter, value) rows plus an
    ``N_trials`` row; highest objective for hard searches, lowest for soft, ties to the
    lowest trial number. Searches without a complete trial give only ``N_trials``."""
    dedup = distinct_by(trials, TRIAL_KEY)
    ok = F.col("state") == "COMPLETE"
    signed = F.when(F.col("mode") == "hard", -F.col("objective")).otherwise(F.col("objective"))
    complete = ok & F.col("objective").isNotNull()
    order = F.when(complete, F.struct(signed.alias("s"), F.col("trial_number").alias("t")))
    best = dedup.groupBy(*SEARCH_KEY).agg(
        F.min_by(F.when(complete, F.col("params")), order).alias("_best"),
        F.count_distinct("trial_number").alias("_n"))
    params = (best.filter(F.col("_best").isNotNull())
                  .select(*SEARCH_KEY, F.explode(F.col("_best")).alias("parameter", "value")))
    count = best.select(*SEARCH_KEY, F.lit("N_trials").alias("parameter"), F.col("_n").cast("string").alias("value"))
    return params.unionByName(count)
