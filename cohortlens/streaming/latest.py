"""Structured Streaming jobs: the latest delivery per HCP and running persona counts.

Both write each micro-batch as one partition of a table in the shared folder (see
:mod:`cohortlens.sources.batches`), with the stream's checkpoint beside it. A micro-batch that is
replayed after a stop replaces its own partition, so no effect is applied twice.

* The population stream keeps no state. Reads take the latest row per key, so late, repeated and
  out-of-order rows have no effect.
* Persona counts drop exact copies by the log's key (a row counts once however often it arrives)
  and write the counts that a micro-batch changed. Counts only grow: the greatest is the current
  one. A copy may arrive at any time, so the keys seen have no watermark; they are spread over the
  state partitions and kept in RocksDB (the session default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from cohortlens.operators.snapshot import PREDICTION_LOG_KEY
from cohortlens.session import job_dir
from cohortlens.sources.batches import BATCH, newest_per_key, read_batches, write_batches
from cohortlens.sources.tables import POPULATION_SCHEMA, PREDICTION_LOG_SCHEMA

LATEST_SCHEMA = "hcp_key bigint, load_ts timestamp, source_batch string, _batch bigint"
COUNTS_SCHEMA = "run_id string, model_name string, label string, count bigint, _batch bigint"


def _stream(spark: SparkSession, source: str, schema: T.StructType, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _write_available(writer: DataStreamWriter, target: str) -> None:
    """Write all input that is there, each micro-batch as a partition of ``<target>/table``."""
    def write(rows: DataFrame, batch_id: int) -> None:
        write_batches(rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")), f"{target}/table")

    (writer.foreachBatch(write).option("checkpointLocation", f"{target}/_checkpoint")
           .trigger(availableNow=True).start().awaitTermination())


def population_latest_stream(spark: SparkSession, source: str, target: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """The latest delivery per ``hcp_key`` of the population rows that stream in from the Parquet
    files of ``source``. A later run with the same ``target`` reads only what is new."""
    target = target or job_dir(spark, "population_latest")
    rows = _stream(spark, source, POPULATION_SCHEMA, files_per_trigger).select("hcp_key", "load_ts", "source_batch")
    _write_available(rows.writeStream, target)
    return newest_per_key(read_batches(spark, f"{target}/table", LATEST_SCHEMA), "hcp_key", "load_ts")


def label_distribution_stream(spark: SparkSession, source: str, target: str | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Running count and percent of predicted personas per run and model over scored
    population rows streaming in from ``source``; an exact copy counts once."""
    target = target or job_dir(spark, "label_counts")
    counts = (_stream(spark, source, PREDICTION_LOG_SCHEMA, files_per_trigger)
              .filter(F.col("split") == "population")
              .dropDuplicates(PREDICTION_LOG_KEY)
              .groupBy("run_id", "model_name", F.col("y_pred").alias("label"))
              .agg(F.count(F.lit(1)).alias("count")))
    _write_available(counts.writeStream.outputMode("update"), target)
    current = (read_batches(spark, f"{target}/table", COUNTS_SCHEMA)
               .groupBy("run_id", "model_name", "label").agg(F.max("count").alias("count")))
    total = F.sum("count").over(Window.partitionBy("run_id", "model_name"))
    return current.withColumn("percent", 100.0 * F.col("count") / total)


def _table_source(base_dir: str, name: str) -> str:
    """A pattern that names the table alone, be it one file or a folder of part files: a
    stream takes a plain path for a folder."""
    return f"{base_dir.rstrip('/')}/{{{name}}}.parquet"


def population_latest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The population table of ``base_dir`` read as a stream into the latest-delivery table."""
    return population_latest_stream(spark, _table_source(base_dir, "hcp_population"))


def label_distribution_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prediction log of ``base_dir`` read as a stream into running persona counts."""
    return label_distribution_stream(spark, _table_source(base_dir, "prediction_log"))
