"""Permutation importance and feature ranking.

A feature's importance is the score lost when its values are shuffled among the scored
rows (within each group when a group column is given). Rows are put into one random order; for every
(feature, repeat) a row takes the value of the row that stands a random distance after it, round the end
of its group. So each shuffle is a permutation that is computed, not sorted.
All (feature, repeat) variants are scored in one pass over a rows x features x repeats
table and reduced by one grouped metric, so the work is spread over the cluster and the
result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.models.learners import PROBA
from cohortlens.models.persona import prediction_expr
from cohortlens.operators import metrics as M
from cohortlens.operators.split import salted_rank
from cohortlens.session import keep

ALL_GROUP = "overall"


def permuted_rows(rows: DataFrame, key: str, features: list[str], repeats: int, seed: int,
                  group: str | None = None) -> DataFrame:
    """Every row once per (feature, repeat), with that feature's value taken from another
    row of the same group: ``_feature`` and ``_repeat`` name the variant."""
    g = group or "_group"
    base = rows if group else rows.withColumn("_group", F.lit(ALL_GROUP))
    ranked = keep(salted_rank(base, [g], key, seed, "perm:base", out="_r0"))
    sizes = ranked.groupBy(F.col(g).alias("_sg")).agg(F.count("*").alias("_n"))
    variants = F.array(*[F.struct(F.lit(f).alias("_feature"), F.lit(r).alias("_repeat")) for f in features
                         for r in range(1, repeats + 1)])
    distance = F.when(F.col("_n") > 1, 1 + F.pmod(F.xxhash64(F.lit(seed), "_feature", "_repeat", g), F.col("_n") - 1)).otherwise(0)
    # The rows are few before they are multiplied, so they have to be spread over the cluster by number.
    spread = 4 * rows.sparkSession.sparkContext.defaultParallelism
    placed = (ranked.join(sizes, F.col(g).eqNullSafe(F.col("_sg"))).repartition(spread, "_r0").select("*", F.inline(variants))
              .withColumn("_rp", (F.col("_r0") - 1 + distance) % F.col("_n") + 1))
    donors = ranked.select(F.col(g).alias("_dg"), F.col("_r0").alias("_dr"),
                           *[F.col(f).alias(f"_d_{f}") for f in features])
    joined = placed.join(donors, (F.col(g).eqNullSafe(F.col("_dg"))) & (F.col("_rp") == F.col("_dr")), "inner")
    replaced = {f: F.when(F.col("_feature") == f, F.col(f"_d_{f}")).otherwise(F.col(f)) for f in features}
    return (joined.withColumns(replaced)
                  .drop("_dg", "_dr", "_rp", "_r0", "_sg", "_n", *[f"_d_{f}" for f in features]))


def hard_scores(scored: DataFrame, keys: list[str], truth: str, classes: list[str]) -> DataFrame:
    """``(keys, metric, score)`` for accuracy and geometric-mean F1 of scored rows."""
    pred = scored.withColumn("_pred", prediction_expr(classes))
    m = M.classification_metrics(pred, keys, truth, "_pred")
    return m.select(*keys, F.explode(F.array(
        F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("score")),
        F.struct(F.lit("gmean_f1").alias("metric"), F.col("gmean_f1").alias("score")))).alias("_s")) \
        .select(*keys, "_s.metric", "_s.score")


def soft_scores(scored: DataFrame, keys: list[str], shares: list[str]) -> DataFrame:
    """``(keys, metric, score)`` with the negated soft log loss (higher is better)."""
    probs = [f"_q{i}" for i in range(len(shares))]
    expanded = scored.withColumns({p: F.get(F.col(PROBA), i) for i, p in enumerate(probs)})
    ll = M.soft_log_loss(expanded, keys, shares, probs)
    return ll.select(*keys, F.lit("neg_log_loss").alias("metric"), (-F.col("log_loss")).alias("score"))


def permutation_importance(model, rows: DataFrame, key: str, features: list[str], score_fn, repeats: int = 5,
                           seed: int = 42, group: str | None = None) -> DataFrame:
    """Mean and population standard deviation over repeats of ``baseline - permuted score``
    per (group,) metric and feature. ``score_fn(scored, keys)`` returns (keys, metric, score)."""
    g = group or "_group"
    base_rows = rows if group else rows.withColumn("_group", F.lit(ALL_GROUP))
    baseline = score_fn(model.proba(base_rows), [g]).withColumnRenamed("score", "baseline")
    permuted = permuted_rows(base_rows, key, features, repeats, seed, g)
    scores = score_fn(model.proba(permuted), [g, "_feature", "_repeat"])
    drops = scores.join(baseline, [g, "metric"], "inner").withColumn("_drop", F.col("baseline") - F.col("score"))
    out = drops.groupBy(g, "metric", F.col("_feature").alias("feature")).agg(
        F.avg("_drop").alias("importance_mean"), F.stddev_pop("_drop").alias("importance_std"),
        F.first("baseline").alias("baseline"), F.count(F.lit(1)).alias("repeats"))
    return out if group else out.drop("_group")


def rank_within(df: DataFrame, groups: list[str], importance: str, feature: str = "feature",
                top_n: int | None = None, out: str = "rank") -> DataFrame:
    """1-based rank by importance descending (null last), ties by feature name; optionally
    only the first ``top_n``. One partition per group; the importance tables are small
    (groups x features)."""
    w = Window.partitionBy(*groups).orderBy(F.col(importance).desc_nulls_last(),
                                            F.col(feature).cast("binary").asc())
    ranked = df.withColumn(out, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(out) <= top_n) if top_n is not None else ranked


def group_spread(rows: DataFrame, group: str, numeric: list[str]) -> Column:
    """Summed sample standard deviation of the numeric features (aggregate expression)."""
    parts = [F.coalesce(F.stddev_samp(F.col(f).cast("double")), F.lit(0.0)) for f in numeric]
    return sum(parts[1:], parts[0])
