"""Streaming and batch-wise ingest: stop part-way, resume, and match the batch result."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import ingest, scorecards
from cohortlens.session import job_dir
from cohortlens.sources.tables import load
from cohortlens.streaming.latest import label_distribution_stream, population_latest_stream

from conftest import sf_dir


def _split_into_files(df, folder: str, parts: int) -> None:
    """Spread the rows over several files; a random spread sends some older deliveries in
    after newer ones."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def _forget_last_batch(target: str) -> None:
    """Leave the checkpoint as a stop between writing a micro-batch and noting its end does, with
    the files of a half-written partition beside it."""
    commits = Path(target, "_checkpoint", "commits")
    last = max((f for f in commits.iterdir() if f.name.isdigit()), key=lambda f: int(f.name))
    for file in (last, commits / f".{last.name}.crc"):
        file.unlink(missing_ok=True)
    staged = Path(target, "table", ".spark-staging-made-up", f"_batch={last.name}")
    staged.mkdir(parents=True)
    (staged / "part-0.parquet").write_bytes(b"made up: half a file")


def test_population_stream_resumes_and_matches_snapshot(spark, tmp_path):
    base = sf_dir("sf0.001")
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    first, second = load(spark, base, "hcp_population").randomSplit([0.4, 0.6], seed=3)
    _split_into_files(first, source, 2)
    population_latest_stream(spark, source, target, files_per_trigger=1)
    _forget_last_batch(target)
    second.repartition(4).write.mode("append").parquet(source)
    out = population_latest_stream(spark, source, target, files_per_trigger=1)
    snap = ingest.ingest_population_snapshot(spark, base)
    joined = out.join(snap.select(F.col("hcp_id").alias("hcp_key"), F.col("load_ts").alias("want")), "hcp_key", "full")
    assert joined.filter(F.col("load_ts").isNull() | F.col("want").isNull() | (F.col("load_ts") != F.col("want"))) \
        .count() == 0


def test_label_stream_counts_copies_once(spark, tmp_path):
    base = sf_dir("sf0.001")
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    log = load(spark, base, "prediction_log")
    first, second = log.randomSplit([0.4, 0.6], seed=3)
    _split_into_files(first, source, 2)
    label_distribution_stream(spark, source, target, files_per_trigger=1)
    _forget_last_batch(target)
    second.unionByName(log.limit(50)).repartition(3).write.mode("append").parquet(source)
    got = label_distribution_stream(spark, source, target, files_per_trigger=1)
    want = scorecards.label_distribution(spark, base)
    assert sorted(map(tuple, got.select("run_id", "model_name", "label", "count").collect())) == \
        sorted(map(tuple, want.select("run_id", "model_name", "label", "count").collect()))


def test_delivery_merge_resumes_without_double_effect(spark):
    base = sf_dir("sf0.001")
    target = job_dir(spark, "merge")
    ingest.merge_population_deliveries(spark, base, target=f"{target}/t", max_batches=3)
    resumed = ingest.merge_population_deliveries(spark, base, target=f"{target}/t")
    fresh = ingest.merge_population_deliveries(spark, base, target=f"{target}/fresh")
    assert resumed.exceptAll(fresh).count() == 0 and fresh.exceptAll(resumed).count() == 0
    keys = load(spark, base, "hcp_population").select("hcp_key").distinct().count()
    assert resumed.count() == keys


def _apply_in_order(rows: list[tuple]) -> dict:
    """Deliveries applied one batch at a time in plain Python: a row replaces the stored row
    of its key only if its load_ts is greater."""
    stored: dict = {}
    for batch in sorted({r[2] for r in rows}):
        incoming: dict = {}
        for r in rows:
            if r[2] == batch and (r[0] not in incoming or r[1] > incoming[r[0]][1]):
                incoming[r[0]] = r
        for key, r in incoming.items():
            if key not in stored or r[1] > stored[key][1]:
                stored[key] = r
    return stored


def _ambiguous(rows: list[tuple]) -> set:
    """Keys with two distinct rows of equal load_ts in one batch: either may win."""
    seen: dict = {}
    out = set()
    for r in set(rows):
        k = (r[0], r[1], r[2])
        if k in seen and seen[k] != r:
            out.add(r[0])
        seen[k] = r
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_delivery_merge_equals_batchwise_rule(spark, scale):
    deliveries = load(spark, sf_dir(scale), "hcp_population").select(*ingest.MERGE_COLUMNS)
    rows = [tuple(r) for r in deliveries.collect()]
    want = _apply_in_order(rows)
    skip = _ambiguous(rows)
    target = job_dir(spark, "merge-rule")
    ingest.apply_deliveries(deliveries, target, max_batches=3)
    ingest.apply_deliveries(deliveries, target)
    got = {r[0]: tuple(r) for r in ingest.merged_population(spark, target).collect()}
    assert got.keys() == want.keys()
    assert {k: v for k, v in got.items() if k not in skip} == {k: v for k, v in want.items() if k not in skip}


def test_equal_load_ts_keeps_the_stored_row(spark):
    # Made-up deliveries: key 1 comes again in a later batch with the same load_ts.
    rows = [(1, datetime(2025, 3, 1), "b1", "Aldoria"), (1, datetime(2025, 3, 1), "b2", "Brevonia"),
            (2, datetime(2025, 3, 1), "b1", "Aldoria"), (2, datetime(2025, 4, 1), "b3", "Calmaris")]
    df = spark.createDataFrame(rows, "hcp_key bigint, load_ts timestamp, source_batch string, country_name string")
    target = job_dir(spark, "merge-ties")
    assert ingest.apply_deliveries(df, target, max_batches=1) == 1
    assert ingest.apply_deliveries(df, target) == 2
    assert ingest.apply_deliveries(df, target) == 0
    got = sorted(tuple(r) for r in ingest.merged_population(spark, target).collect())
    assert got == [rows[0], rows[3]]
