"""Spark session defaults and the shared working folder for written tables."""

from __future__ import annotations

import contextvars
import functools
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.ui.retainedExecutions": "200",
    "spark.cleaner.periodicGC.interval": "5min",
    # Streaming state (the dedup keys of the persona-count stream) lives in RocksDB on local
    # disk, spread over the state partitions, instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cohortlens",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE on, UI off)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables, models and stream checkpoints.

    It is the session's ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    when neither is set, as in a local test session, a private folder is made and set.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="cohortlens-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, spark: SparkSession | None = None):
    """Reliable checkpoint into the shared folder; survives the loss of executors."""
    spark = spark or df.sparkSession
    shared_dir(spark)
    return df.checkpoint(eager=True)


# The tables that the running job keeps. Steps in other threads see it if run in a copy of the job's context.
_KEPT: contextvars.ContextVar[list | None] = contextvars.ContextVar("kept", default=None)


def keep(df):
    """Persist ``df`` for reuse within the running job; :func:`released` frees it when the
    job ends, so repeated jobs in one session do not pile up cached tables."""
    df = df.persist()
    if (kept := _KEPT.get()) is not None:
        kept.append(df)
    return df


_WRITTEN_MARK = "_cohortlens_written"


def read_written(spark: SparkSession, path: str):
    """Read back a table the job has just written. Its lineage is already a plain scan of
    the shared folder, so :func:`released` does not write it a second time."""
    df = spark.read.parquet(path)
    setattr(df, _WRITTEN_MARK, True)
    return df


def released(job):
    """Decorator for a job ``(spark, base_dir, ...) -> DataFrame``: the result is written
    to the shared folder (a reliable checkpoint, so later actions neither recompute the
    fits nor depend on cached blocks) unless it is already a table the job wrote and read
    back, then every table the job kept is unpersisted."""
    @functools.wraps(job)
    def run(spark, *args, **kwargs):
        kept: list = []
        outer = _KEPT.set(kept)
        try:
            out = job(spark, *args, **kwargs)
            return out if getattr(out, _WRITTEN_MARK, False) else cut_lineage(out, spark)
        finally:
            _KEPT.reset(outer)
            for df in kept:
                df.unpersist()
    return run
