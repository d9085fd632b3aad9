"""What the survey says of the whole market once its specialties count as much as they do there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.snapshot import PROFILE_CLASSES, SURVEY_KEY, distinct_by
from cohortlens.session import keep, released
from cohortlens.sources.tables import load

CELL = ["country", "specialty"]
ALL = "All"


def cleaned(name: str) -> Column:
    """A text without case and surrounding white space; null when nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(name, r"^\s+|\s+$", "")), F.lit(""))


def _regions(cells: DataFrame) -> DataFrame:
    """Every cell once for its country and once for all countries."""
    return cells.withColumn("region", F.explode(F.array("country", F.lit(ALL))))


@released
def market_persona_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each persona's share among the surveyed HCPs of a country and, with every specialty weighted by its HCPs in the
    market, among all HCPs there; the bias between them, and how much of the market the survey's specialties cover."""
    people = distinct_by(load(spark, base_dir, "hcp_survey"), SURVEY_KEY).withColumns({c: cleaned(c) for c in CELL}).dropna(subset=CELL)
    latest = load(spark, base_dir, "hcp_population").groupBy("hcp_key").agg(
        *[F.max(F.struct("load_ts", cleaned(raw).alias("value")))["value"].alias(c) for raw, c in (("country_name", "country"), ("spec_desc", "specialty"))])
    market = keep(latest.dropna(subset=CELL).groupBy(*CELL).agg(F.count("*").alias("m")))
    cells = keep(people.groupBy(*CELL).agg(F.count("*").alias("n")).join(market, CELL, "left").fillna(0, ["m"]))

    personas = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("label")) for t in PROFILE_CLASSES])
    found = keep(people.select(*CELL, F.inline(personas)).dropna(subset=["label"]).groupBy(*CELL, "target", "label").agg(F.count("*").alias("k")))
    shares = (_regions(found.join(cells, CELL)).groupBy("region", "target", "label")
              .agg(F.sum("k").alias("k"), F.sum(F.col("k") / F.col("n") * F.col("m")).alias("weighted")))
    # A target has a handful of labels.
    labels = F.array(*[F.struct(F.lit(r.target).alias("target"), F.lit(r.label).alias("label"))
                       for r in found.select("target", "label").distinct().orderBy("target", "label").collect()])
    surveyed = _regions(cells).groupBy("region").agg(F.sum("n").alias("survey_hcps"), F.sum("m").alias("covered"))
    sizes = surveyed.join(_regions(market).groupBy("region").agg(F.sum("m").alias("market_hcps")), "region", "left").fillna(0, ["market_hcps"])
    rows = sizes.select("*", F.inline(labels)).join(shares, ["region", "target", "label"], "left").fillna(0, ["k", "weighted"])
    survey_share, market_share = F.col("k") / F.col("survey_hcps"), F.try_divide("weighted", "covered")
    return rows.select(F.col("region").alias("country"), "target", "label", "survey_hcps", "market_hcps", survey_share.alias("survey_share"),
                       market_share.alias("market_share"), (survey_share - market_share).alias("bias"),
                       F.try_divide("covered", "market_hcps").alias("coverage"))


MARKET_PERSONA_SHARES_SQL = r"""
WITH s AS (SELECT nullif(lower(regexp_replace(country, '^\s+|\s+$', '', 'g')), '') AS country,
                  nullif(lower(regexp_replace(specialty, '^\s+|\s+$', '', 'g')), '') AS specialty, adoption_profile, digital_profile
           FROM (SELECT DISTINCT * FROM hcp_survey)),
p AS (SELECT hcp_key, max(nullif(lower(regexp_replace(country_name, '^\s+|\s+$', '', 'g')), '')) AS country,
             max(nullif(lower(regexp_replace(spec_desc, '^\s+|\s+$', '', 'g')), '')) AS specialty
      FROM hcp_population q WHERE load_ts = (SELECT max(load_ts) FROM hcp_population r WHERE r.hcp_key = q.hcp_key) GROUP BY hcp_key),
people AS (SELECT * FROM s WHERE country IS NOT NULL AND specialty IS NOT NULL),
market AS (SELECT * FROM p WHERE country IS NOT NULL AND specialty IS NOT NULL),
long AS (SELECT country, specialty, 'adoption_profile' AS target, adoption_profile AS label FROM people
         UNION ALL SELECT country, specialty, 'digital_profile', digital_profile FROM people),
cells AS (SELECT c.country, c.specialty, t.target, t.label, count(*) FILTER (l.label = t.label) / count(*) AS share,
                 (SELECT count(*) FROM market m WHERE m.country = c.country AND m.specialty = c.specialty) AS m
          FROM (SELECT DISTINCT country, specialty FROM people) c, (SELECT DISTINCT target, label FROM long WHERE label IS NOT NULL) t
          JOIN long l ON l.country = c.country AND l.specialty = c.specialty AND l.target = t.target GROUP BY ALL),
regions AS (SELECT DISTINCT country AS region FROM people UNION ALL SELECT 'All'),
sums AS (SELECT region, target, label, sum(share * m) AS weighted, sum(m) AS covered,
                (SELECT count(*) FROM people WHERE region IN ('All', country)) AS survey_hcps,
                (SELECT count(*) FROM market WHERE region IN ('All', country)) AS market_hcps,
                (SELECT count(*) FROM long l WHERE region IN ('All', l.country) AND l.target = c.target AND l.label = c.label) AS hits
         FROM regions JOIN cells c ON region IN ('All', c.country) GROUP BY region, target, label)
SELECT region AS country, target, label, survey_hcps, market_hcps, hits / survey_hcps AS survey_share,
       CASE WHEN covered > 0 THEN weighted / covered END AS market_share,
       hits / survey_hcps - CASE WHEN covered > 0 THEN weighted / covered END AS bias,
       CASE WHEN market_hcps > 0 THEN covered / market_hcps END AS coverage
FROM sums
"""
