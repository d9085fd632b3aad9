"""Tables that grow batch by batch, with one partition per batch.

A batch replaces its own partition when it is written again, so a job that was stopped simply
writes its last batch anew. Spark moves a partition into place once all its rows are written: a
partition that exists is a batch that was applied. Readers decide what a later batch means for the
rows of an earlier one, see :func:`newest_per_key`.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def write_batches(rows: DataFrame, path: str) -> None:
    """Write ``rows`` into the partitions that their ``_batch`` names; other partitions stay."""
    # Rebalancing gives small batches one file each and splits large ones over several tasks.
    (rows.hint("rebalance", BATCH).write.partitionBy(BATCH).option("partitionOverwriteMode", "dynamic")
         .mode("overwrite").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of all batches, with their ``_batch``; no rows before the first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def newest_per_key(rows: DataFrame, key: str, time: str) -> DataFrame:
    """Per ``key`` the row of the latest ``time``. Of equal times the earliest batch wins, as a
    stored row isn't replaced by an equally old one; within a batch the smallest row does."""
    others = [c for c in rows.columns if c not in (key, BATCH)]
    age = F.struct(F.col(time).isNull(), -F.unix_micros(time), F.col(BATCH), *others)
    newest = rows.groupBy(key).agg(F.min_by(F.struct(*others), age).alias("row"))
    return newest.select(key, "row.*")
