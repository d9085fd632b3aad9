"""Exact, repeatable stratified splits, folds and balanced bootstrap draws.

Rows are ordered inside a stratum by ``md5(seed:purpose:id)``, then id, so membership
depends only on the seed, the row's id and its stratum, never on partitioning. A plain
``row_number`` window over a stratum would put a whole stratum (one label may hold a third
of the rows) into one task, so ranks are built in two phases: count rows per
(stratum, hash bucket), turn the counts into running offsets on that small table, then
number rows within each bucket and add the bucket's offset. The result equals the plain
window rank.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.expressions import hash_bucket, joined_key, order_hash

# Hex digits of the hash that pick a bucket: 16**3 = 4096 buckets per stratum.
BUCKET_HEX_DIGITS = 3


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def salted_rank(df: DataFrame, groups: list[str], key: str, seed: int, purpose: str,
                out: str = "rank", hex_digits: int = BUCKET_HEX_DIGITS) -> DataFrame:
    """1-based rank of each row within ``groups`` by ``md5(seed:purpose:key)``, then ``key``.

    Equal to ``row_number() OVER (PARTITION BY groups ORDER BY hash, key)`` but no task
    sees more than one hash bucket of a group.
    """
    hashed = df.withColumn("_h", order_hash(seed, purpose, key)).withColumn("_b", hash_bucket("_h", hex_digits))
    counts = hashed.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_bn").over(w), F.lit(0))).drop("_bn")
    offsets = offsets.select(*[F.col(g).alias(f"_o_{g}") for g in groups], F.col("_b").alias("_ob"), "_off")
    cond = F.col("_b") == F.col("_ob")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    joined = hashed.join(offsets, cond, "inner")
    within = Window.partitionBy(*groups, "_b").orderBy("_h", key)
    return (joined.withColumn(out, (F.col("_off") + F.row_number().over(within)).cast("long"))
                  .drop("_h", "_b", "_ob", "_off", *[f"_o_{g}" for g in groups]))


def stratum_key(target: str, group: str = "country", extra: list[str] | None = None) -> Column:
    """Default stratum ``<target>_<group>``; a null part prints as ``nan``."""
    return joined_key(target, group, *(extra or []))


def split_quotas(df: DataFrame, stratum: str, share: float | Fraction) -> DataFrame:
    """Held-out rows per stratum: ``floor(share*n_s)`` each, then the remaining
    ``ceil(share*n) - sum`` slots one each by largest fractional part, ties by stratum name;
    no quota exceeds ``n_s - 1``, and slots a stratum cannot take pass on in the same order.
    Returns ``(stratum, n_s, quota)``."""
    return quotas_from_counts(df.groupBy(stratum).agg(F.count(F.lit(1)).alias("n_s")), stratum, share)


def quotas_from_counts(counts: DataFrame, stratum: str, share: float | Fraction) -> DataFrame:
    """:func:`split_quotas` from a table of ``(stratum, n_s)`` rows.

    Exact rational arithmetic. The windows without a partition run on the one-row-per-stratum
    table only (labels x countries rows), never on the data.
    """
    frac = Fraction(share).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    scaled = F.col("n_s") * F.lit(num)
    base = F.floor(scaled / F.lit(den)).cast("long")
    counts = (counts.withColumn("_base", F.least(base, F.col("n_s") - 1))
                    .withColumn("_rem", F.pmod(scaled, F.lit(den)))
                    .withColumn("_cap", (F.col("_base") < F.col("n_s") - 1).cast("int")))
    total_n = F.sum("n_s").over(Window.partitionBy())
    total_base = F.sum("_base").over(Window.partitionBy())
    counts = counts.withColumn("_extra", F.ceil(total_n * F.lit(num) / F.lit(den)) - total_base)
    order = Window.partitionBy().orderBy(F.col("_cap").desc(), F.col("_rem").desc(),
                                         F.col(stratum).cast("binary").asc())
    counts = counts.withColumn("_pos", F.row_number().over(order))
    quota = F.col("_base") + F.when((F.col("_cap") == 1) & (F.col("_pos") <= F.col("_extra")), 1).otherwise(0)
    return counts.select(stratum, "n_s", quota.cast("long").alias("quota"))


def stratified_split(df: DataFrame, key: str, stratum: str, share: float = 0.2, seed: int = 42,
                     purpose: str = "test", held_out: str = "test", kept: str = "train",
                     out: str = "split") -> DataFrame:
    """Tag exactly each stratum's quota of rows as ``held_out`` and the rest ``kept``."""
    quotas = split_quotas(df, stratum, share).select(F.col(stratum).alias("_qs"), "quota")
    ranked = salted_rank(df, [stratum], key, seed, purpose, out="_r")
    joined = ranked.join(quotas, ranked[stratum].eqNullSafe(quotas["_qs"]), "left")
    tag = F.when(F.col("_r") <= F.coalesce(F.col("quota"), F.lit(0)), F.lit(held_out)).otherwise(F.lit(kept))
    return joined.withColumn(out, tag).drop("_qs", "quota", "_r")


def three_way_split(df: DataFrame, key: str, stratum: str, test_share: float = 0.2, valid_share: float = 0.2,
                    seed: int = 42, out: str = "split") -> DataFrame:
    """Test rows by quota from all rows, then valid rows by quota from the rest.

    One ranking serves both cuts: the first ``q_test`` rows of a stratum in hash order are
    test; the rest keep that order, so the next ``q_valid`` rows are the valid rows, where
    ``q_valid`` is the quota of the rest (``n_s - q_test`` rows per stratum) computed on the
    one-row-per-stratum table. The data is ranked once and scanned once.
    """
    test_q = split_quotas(df, stratum, test_share)
    rest = test_q.select(stratum, (F.col("n_s") - F.col("quota")).alias("n_s"))
    valid_q = quotas_from_counts(rest, stratum, valid_share)
    tq = test_q.select(F.col(stratum).alias("_qs"), F.col("quota").alias("_qt"))
    vq = valid_q.select(F.col(stratum).alias("_vs"), F.col("quota").alias("_qv"))
    quotas = tq.join(vq, tq["_qs"].eqNullSafe(vq["_vs"])).drop("_vs")
    ranked = salted_rank(df, [stratum], key, seed, "test", out="_r")
    joined = ranked.join(quotas, ranked[stratum].eqNullSafe(quotas["_qs"]), "left")
    q_test, q_valid = F.coalesce(F.col("_qt"), F.lit(0)), F.coalesce(F.col("_qv"), F.lit(0))
    tag = (F.when(F.col("_r") <= q_test, F.lit("test"))
            .when(F.col("_r") <= q_test + q_valid, F.lit("valid"))
            .otherwise(F.lit("train")))
    return joined.withColumn(out, tag).drop("_qs", "_qt", "_qv", "_r")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42, purpose: str = "fold",
                     out: str = "fold") -> DataFrame:
    """Fold 1..k per row; within each class fold j holds ``ceil(n_c/k)`` rows if
    ``j <= n_c mod k``, else ``floor(n_c/k)``."""
    ranked = salted_rank(df, [label], key, seed, purpose, out="_r")
    return ranked.withColumn(out, ((F.col("_r") - 1) % k + 1).cast("int")).drop("_r")


def balanced_sample(df: DataFrame, key: str, label: str, seed: int = 42, purpose: str = "bag") -> DataFrame:
    """Class-balanced bootstrap: for every class, ``m`` draws with replacement from its rows,
    where ``m`` is the smallest class size. Returns ``(label, draw_id)`` plus the drawn row's
    other columns (its ``key`` among them)."""
    return BalancedSampler(df, key, label).draw(seed, purpose)


class BalancedSampler:
    """Class-balanced bootstrap draws from one ranking of the rows, so several bootstraps
    (one per tree of a forest) share the ranking and the class sizes.

    Draw ``j`` of class ``c`` takes the row ranked ``pmod(xxhash64(seed, purpose, c, j), n_c) + 1``;
    draw ids are the ranks ``1..m`` themselves, so no row generator or cross product is needed.
    """

    def __init__(self, df: DataFrame, key: str, label: str, order_seed: int = 0):
        self.columns = df.columns
        self.label = label
        self.ranked = salted_rank(df, [label], key, order_seed, "bag:order", out="_r").persist()
        self.sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc")).persist()
        row = self.sizes.agg(F.min("_nc")).first()
        self.m = row[0] if row else None

    def draw(self, seed: int, purpose: str = "bag") -> DataFrame:
        label, others = self.label, [c for c in self.columns if c != self.label]
        if self.m is None:
            return self.ranked.limit(0).select(label, F.lit(0).alias("draw_id"), *others)
        draws = (self.ranked.filter(F.col("_r") <= self.m)
                     .select(F.col(label).alias("_dl"), F.col("_r").alias("draw_id"))
                     .join(self.sizes.withColumnRenamed(label, "_dl"), "_dl"))
        pos = F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), F.col("_dl"), F.col("draw_id")), F.col("_nc")) + 1
        draws = draws.withColumn("_pick", pos).drop("_nc")
        ranked = self.ranked
        picked = draws.join(ranked, (draws["_dl"] == ranked[label]) & (draws["_pick"] == ranked["_r"]), "inner")
        return picked.select(F.col(label), F.col("draw_id").cast("int").alias("draw_id"), *others)

    def release(self) -> None:
        self.ranked.unpersist()
        self.sizes.unpersist()


def stratum_proportions(df: DataFrame, stratum: str, fold: str = "fold") -> DataFrame:
    """Share of each stratum on the train side (all other folds) and the validation side of
    every fold: ``(category, proportion, fold, dataset)``, from one grouped count pivoted
    by fold (one row per stratum); strata absent from a side are not listed for it."""
    folds = sorted(r[0] for r in df.select(fold).distinct().collect())
    wide = df.groupBy(stratum).pivot(fold, folds).agg(F.count(F.lit(1))).fillna(0)
    total = sum((F.col(f"`{f}`") for f in folds), F.lit(0))
    entries = []
    for f in folds:
        c = F.col(f"`{f}`")
        entries.append(F.struct(F.lit(f).alias("fold"), F.lit("train").alias("dataset"), (total - c).alias("n")))
        entries.append(F.struct(F.lit(f).alias("fold"), F.lit("validation").alias("dataset"), c.alias("n")))
    long = (wide.select(F.col(stratum).alias("category"), F.explode(F.array(*entries)).alias("_e"))
                .select("category", "_e.fold", "_e.dataset", "_e.n").filter(F.col("n") > 0))
    side = Window.partitionBy("fold", "dataset")
    return long.select("category", (F.col("n") / F.sum("n").over(side)).alias("proportion"), "fold", "dataset")
