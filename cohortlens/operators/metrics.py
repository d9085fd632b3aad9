"""Quality metrics of hard (label) and soft (share) predictions.

Hard metrics all derive from one confusion-count aggregate per grouping: the scored rows
are reduced map-side to (keys, truth, prediction, count), a table of at most K*K rows per
group, and every metric is computed from that. The reports per country, per model and
per split therefore cost a single pass over the scored rows whatever the number of
groups, and a hot country or class only makes a larger partial aggregate, not a larger
task. Soft metrics are one aggregate of sums per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_CLIP = 1e-15
ALL = "All"
ALL_PROFILES = "All Profiles"


# ----------------------------------------------------------------------------- hard mode

def confusion_counts(df: DataFrame, keys: list[str], truth: str = "y_true", pred: str = "y_pred") -> DataFrame:
    """``(keys, truth, pred, n)``: rows per truth and prediction within each group."""
    return df.groupBy(*keys, F.col(truth).alias("t"), F.col(pred).alias("p")).agg(F.count(F.lit(1)).alias("n"))


def class_stats(conf: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and class: support, predicted and true-positive counts, from confusion counts."""
    entries = F.array(
        F.struct(F.col("t").alias("c"), F.col("n").alias("support"), F.lit(0).cast("long").alias("predicted"),
                 F.when(F.col("t") == F.col("p"), F.col("n")).otherwise(F.lit(0)).cast("long").alias("tp")),
        F.struct(F.col("p").alias("c"), F.lit(0).cast("long").alias("support"), F.col("n").alias("predicted"),
                 F.lit(0).cast("long").alias("tp")),
    )
    exploded = conf.select(*keys, F.explode(entries).alias("_e")).filter(F.col("_e.c").isNotNull())
    return (exploded.groupBy(*keys, F.col("_e.c").alias("label"))
                    .agg(F.sum("_e.support").alias("support"), F.sum("_e.predicted").alias("predicted"),
                         F.sum("_e.tp").alias("tp")))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def with_class_scores(stats: DataFrame) -> DataFrame:
    """Adds per-class precision, recall and F1 (0 where a denominator is 0)."""
    return stats.withColumns({
        "precision": _ratio(F.col("tp"), F.col("predicted")),
        "recall": _ratio(F.col("tp"), F.col("support")),
        "f1": _ratio(2 * F.col("tp"), F.col("support") + F.col("predicted")),
    })


def gmean_expr(f1: Column, support: Column) -> Column:
    """Aggregate: geometric mean of F1 over classes present in the truth; 0 if any is 0."""
    present = support > 0
    any_zero = F.max(F.when(present & (f1 <= 0), 1).otherwise(0)) == 1
    mean_log = F.avg(F.when(present & (f1 > 0), F.log(f1)))
    return F.when(any_zero, F.lit(0.0)).otherwise(F.exp(mean_log))


def scores_from_stats(scored: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group: size, accuracy, support-weighted precision, recall, F1, gmean F1."""
    n = F.sum("support")
    return scored.groupBy(*keys).agg(
        n.cast("long").alias("sample_size"),
        (F.sum("tp") / n).alias("accuracy"),
        (F.sum(F.col("precision") * F.col("support")) / n).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / n).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / n).alias("f1"),
        gmean_expr(F.col("f1"), F.col("support")).alias("gmean_f1"),
    )


def classification_metrics(df: DataFrame, keys: list[str], truth: str = "y_true", pred: str = "y_pred") -> DataFrame:
    """Accuracy, weighted precision, recall and F1, and geometric-mean F1 per group."""
    conf = confusion_counts(df, keys, truth, pred)
    return scores_from_stats(with_class_scores(class_stats(conf, keys)), keys)


def gmean_f1(df: DataFrame, keys: list[str], truth: str = "y_true", pred: str = "y_pred") -> DataFrame:
    return classification_metrics(df, keys, truth, pred).select(*keys, "gmean_f1")


def with_all_group(conf: DataFrame, keys: list[str], group: str, all_label: str = ALL) -> DataFrame:
    """Confusion counts per non-null group plus an ``All`` group over every row of the
    outer keys (null groups included), both from the small confusion table in one pass:
    each count row is tagged with its group and with the overall group, then summed."""
    tags = F.array(F.struct(F.col(group).alias("g"), F.lit(0).alias("o")),
                   F.struct(F.lit(all_label).alias("g"), F.lit(1).alias("o")))
    tagged = (conf.select(*keys, "t", "p", "n", F.explode(tags).alias("_tag"))
                  .filter(F.col("_tag.g").isNotNull()))
    summed = tagged.groupBy(*keys, F.col("_tag.g").alias(group), F.col("_tag.o").alias("_o"), "t", "p") \
                   .agg(F.sum("n").alias("n"))
    return summed.drop("_o")


def metrics_by_group(df: DataFrame, keys: list[str], group: str = "country", truth: str = "y_true",
                     pred: str = "y_pred") -> DataFrame:
    """Classification metrics per group value plus an ``All`` row per outer key."""
    conf = with_all_group(confusion_counts(df, keys + [group], truth, pred), keys, group)
    gkeys = keys + [group]
    return scores_from_stats(with_class_scores(class_stats(conf, gkeys)), gkeys)


def classification_report(df: DataFrame, keys: list[str], truth: str = "y_true", pred: str = "y_pred") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus ``accuracy``, ``macro avg`` and
    ``weighted avg`` rows per group."""
    scored = with_class_scores(class_stats(confusion_counts(df, keys, truth, pred), keys))
    per_class = scored.select(*keys, "label", "precision", "recall", "f1", F.col("support").cast("long"))
    n = F.sum("support")
    summary = scored.groupBy(*keys).agg(
        n.cast("long").alias("_n"), (F.sum("tp") / n).alias("_acc"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        (F.sum(F.col("precision") * F.col("support")) / n).alias("_wp"),
        (F.sum(F.col("recall") * F.col("support")) / n).alias("_wr"),
        (F.sum(F.col("f1") * F.col("support")) / n).alias("_wf"))
    null = F.lit(None).cast("double")
    rows = F.array(
        F.struct(F.lit("accuracy").alias("label"), null.alias("precision"), null.alias("recall"),
                 F.col("_acc").alias("f1"), F.col("_n").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("_mp").alias("precision"), F.col("_mr").alias("recall"),
                 F.col("_mf").alias("f1"), F.col("_n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("_wp").alias("precision"), F.col("_wr").alias("recall"),
                 F.col("_wf").alias("f1"), F.col("_n").alias("support")),
    )
    extra = summary.select(*keys, F.explode(rows).alias("_e")).select(*keys, "_e.*")
    return per_class.unionByName(extra)


def confusion_matrix(df: DataFrame, keys: list[str], label_scope: list[str], truth: str = "y_true",
                     pred: str = "y_pred") -> DataFrame:
    """Zero-filled counts for every (true, predicted) pair of the labels seen within
    ``label_scope`` (a prefix of ``keys``).

    One scan and one grouped count; the rest works on one row per group: a
    (true, predicted) -> count map, the labels of the scope gathered by a window over those
    rows, and the K x K grid expanded per group with a map lookup. No row-level pairs are
    formed and the input is read once."""
    conf = confusion_counts(df, keys, truth, pred)
    pair = F.struct(F.col("t").alias("t"), F.col("p").alias("p"))
    entries = F.filter(F.collect_list(F.struct(pair.alias("k"), F.col("n").alias("v"))),
                       lambda e: e["k"]["t"].isNotNull() & e["k"]["p"].isNotNull())
    seen = F.filter(F.flatten(F.collect_list(F.array("t", "p"))), lambda x: x.isNotNull())
    per_group = conf.groupBy(*keys).agg(F.map_from_entries(entries).alias("_m"),
                                        F.array_distinct(seen).alias("_gl"))
    scope = Window.partitionBy(*label_scope) if label_scope else Window.partitionBy()
    labelled = per_group.withColumn("_ls", F.array_distinct(F.flatten(F.collect_list("_gl").over(scope))))
    grid = (labelled.select(*keys, "_m", "_ls", F.explode("_ls").alias("true_label"))
                    .select(*keys, "_m", "true_label", F.explode("_ls").alias("predicted_label")))
    lookup = F.element_at("_m", F.struct(F.col("true_label").alias("t"), F.col("predicted_label").alias("p")))
    return grid.select(*keys, "true_label", "predicted_label", F.coalesce(lookup, F.lit(0)).cast("long").alias("count"))


def accuracy(df: DataFrame, keys: list[str], truth: str = "y_true", pred: str = "y_pred") -> DataFrame:
    return df.groupBy(*keys).agg(F.avg((F.col(truth) == F.col(pred)).cast("double")).alias("accuracy"),
                                 F.count(F.lit(1)).alias("sample_size"))


# ----------------------------------------------------------------------------- soft mode

def clipped_log(p: Column) -> Column:
    return F.log(F.least(F.greatest(p, F.lit(LOG_CLIP)), F.lit(1 - LOG_CLIP)))


def row_log_loss(truth: list[str], probs: list[str]) -> Column:
    """``-sum y_k * ln(clip(p_k))`` for one row; null if any probability is null."""
    terms = [F.col(y) * clipped_log(F.col(p)) for y, p in zip(truth, probs)]
    any_null = F.greatest(*[F.col(p).isNull().cast("int") for p in probs]) == 1
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.when(any_null, F.lit(None).cast("double")).otherwise(-total)


def complete_truth(df: DataFrame, truth: list[str]) -> DataFrame:
    return df.filter(F.greatest(*[F.col(c).isNull().cast("int") for c in truth]) == 0)


def soft_log_loss(df: DataFrame, keys: list[str], truth: list[str], probs: list[str]) -> DataFrame:
    """Mean soft log loss per group (rows with complete truth)."""
    q = complete_truth(df, truth)
    return q.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(row_log_loss(truth, probs)).alias("log_loss"))


def _soft_aggregates(df: DataFrame, keys: list[str], truth: list[str], probs: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_n"), F.avg(row_log_loss(truth, probs)).alias("_ll")]
    for i, (y, p) in enumerate(zip(truth, probs), start=1):
        err = F.col(y) - F.col(p)
        aggs += [F.avg(F.abs(err)).alias(f"_mae{i}"), F.avg(err * err).alias(f"_mse{i}"),
                 F.sum(err * err).alias(f"_ssr{i}"), (F.var_pop(F.col(y)) * F.count(F.lit(1))).alias(f"_sst{i}")]
    return df.groupBy(*keys).agg(*aggs)


def _r2(i: int) -> Column:
    ssr, sst = F.col(f"_ssr{i}"), F.col(f"_sst{i}")
    return (F.when(F.col("_n") < 2, F.lit(None).cast("double"))
             .when(sst == 0, F.when(ssr == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
             .otherwise(1 - ssr / sst))


def _mean(cols: list[Column]) -> Column:
    return sum(cols[1:], cols[0]) / F.lit(float(len(cols)))


def soft_metrics(df: DataFrame, keys: list[str], truth: list[str], probs: list[str],
                 profile_names: list[str] | None = None) -> DataFrame:
    """MAE, MSE and R2 per class, plus an ``All Profiles`` row of their plain means that
    alone carries the log loss."""
    k = len(truth)
    names = profile_names or [str(i) for i in range(1, k + 1)]
    agg = _soft_aggregates(complete_truth(df, truth), keys, truth, probs)
    null = F.lit(None).cast("double")
    rows = [F.struct(F.lit(names[i - 1]).alias("profile"), F.col(f"_mae{i}").alias("mae"),
                     F.col(f"_mse{i}").alias("mse"), _r2(i).alias("r2"), null.alias("log_loss"))
            for i in range(1, k + 1)]
    rows.append(F.struct(F.lit(ALL_PROFILES).alias("profile"),
                         _mean([F.col(f"_mae{i}") for i in range(1, k + 1)]).alias("mae"),
                         _mean([F.col(f"_mse{i}") for i in range(1, k + 1)]).alias("mse"),
                         _mean([_r2(i) for i in range(1, k + 1)]).alias("r2"),
                         F.col("_ll").alias("log_loss")))
    return (agg.select(*keys, F.col("_n").cast("long").alias("sample_size"), F.explode(F.array(*rows)).alias("_e"))
               .select(*keys, "_e.profile", "sample_size", "_e.mae", "_e.mse", "_e.r2", "_e.log_loss"))


def results_table(df: DataFrame, keys: list[str], group: str, truth: list[str], probs: list[str]) -> DataFrame:
    """Soft metrics per group value and for an ``All`` group of every row (null groups
    included). One scan: each row is counted under its group and, tagged apart, under
    ``All``, and both reduce in the same grouped aggregate."""
    q = complete_truth(df, truth)
    tags = F.array(F.struct(F.col(group).alias("g"), F.lit(0).alias("o")),
                   F.struct(F.lit(ALL).alias("g"), F.lit(1).alias("o")))
    tagged = (q.withColumn("_tag", F.explode(tags)).filter(F.col("_tag.g").isNotNull())
               .withColumns({group: F.col("_tag.g"), "_o": F.col("_tag.o")}).drop("_tag"))
    return soft_metrics(tagged, keys + [group, "_o"], truth, probs).drop("_o")


def model_comparison(df: DataFrame, keys: list[str], truth: list[str], probs: list[str],
                     mode: str = "softweights") -> DataFrame:
    """One row per model with overall soft metrics (the ``All Profiles`` values)."""
    sm = soft_metrics(df, keys, truth, probs).filter(F.col("profile") == ALL_PROFILES)
    return sm.select(*keys, F.lit(mode).alias("mode"), "sample_size", "log_loss", "mae", "mse", "r2")


def prediction_spread(df: DataFrame, keys: list[str], probs: list[str], threshold: float = 1e-6) -> DataFrame:
    """Mean, min, max and population std per class; ``collapsed`` when every class's std is
    under ``threshold``."""
    aggs = []
    for i, p in enumerate(probs, start=1):
        aggs += [F.avg(p).alias(f"_mean{i}"), F.min(p).alias(f"_min{i}"), F.max(p).alias(f"_max{i}"),
                 F.stddev_pop(p).alias(f"_std{i}")]
    agg = df.groupBy(*keys).agg(*aggs)
    collapsed = F.lit(True)
    for i in range(1, len(probs) + 1):
        collapsed = collapsed & F.coalesce(F.col(f"_std{i}") < threshold, F.lit(False))
    rows = F.array(*[F.struct(F.lit(i).alias("class_index"), F.col(f"_mean{i}").alias("mean"),
                              F.col(f"_min{i}").alias("min"), F.col(f"_max{i}").alias("max"),
                              F.col(f"_std{i}").alias("std")) for i in range(1, len(probs) + 1)])
    return (agg.select(*keys, collapsed.alias("collapsed"), F.explode(rows).alias("_e"))
               .select(*keys, "_e.class_index", "_e.mean", "_e.min", "_e.max", "_e.std", "collapsed"))


# ----------------------------------------------------------------------------- champions

def pick_best(scores: DataFrame, keys: list[str], candidate: str, score: str, higher_is_better: bool) -> DataFrame:
    """Per group the candidate with the best score; ties go to the first candidate in binary
    order. One aggregate (``min`` of an ordered struct), no sort of the scored rows."""
    s = -F.col(score) if higher_is_better else F.col(score)
    order = F.struct(s.alias("s"), F.col(candidate).cast("binary").alias("c"), F.col(score).alias("v"))
    best = scores.filter(F.col(score).isNotNull()).groupBy(*keys).agg(F.min(order).alias("_best"))
    return best.select(*keys, F.col("_best.c").cast("string").alias(candidate), F.col("_best.v").alias(score))
