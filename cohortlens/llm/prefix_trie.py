"""The trie of conversation prefixes: which opening turns conversations share, and what that saves.

Each node is a distinct sequence of first turns. A prefix is known by two 64-bit digests that
combine the hashes of its turns and their places. Most prefixes belong to one conversation
alone, so a count-min sketch of all prefixes screens them: where it counts one, no other conversation has
the prefix, nor any longer one, and the nodes of that tail are emitted where they are. Only the
prefixes that may be shared are shuffled and grouped exactly; a miscount costs time, not truth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

# Rows of the sketch, and cells in each: 16 to 32 for each prefix, but at most MAX_CELLS.
SKETCH_ROWS = 2
LEAST_CELLS = 1 << 16
MAX_CELLS = 1 << 24
NODE = ["depth", "left", "right"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and prefix: ``conv_id``, ``depth`` (0 for the root), the prefix's digests
    ``left`` and ``right``, ``bytes`` of its last text and ``ends``, whether the conversation ends there."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.select("conv_id", F.lit(1).alias("kind"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"),
                        F.octet_length(text).cast("long").alias("bytes"))
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = known.distinct().select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                                    *[F.lit(0).cast("long").alias(c) for c in ("a", "b", "bytes")])
    told = Window.partitionBy("conv_id").orderBy("kind", F.asc_nulls_first("turn"), "a", "b")
    sofar = told.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def digest(*parts: str) -> Column:
        return F.bit_xor(F.when(F.col("kind") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64(*parts))).over(sofar)
    return (said.union(roots).withColumn("depth", (F.row_number().over(told) - 1).cast("long"))
            .select("conv_id", "depth", digest("depth", "a", "b").alias("left"), digest("b", "depth", "a").alias("right"), "bytes",
                    F.lead("kind").over(told).isNull().alias("ends")))


def _cells(digests: np.ndarray, cells: int) -> np.ndarray:
    """The cell of each digest in each row of the sketch."""
    bits = digests.view(np.uint64)
    return np.array([(bits >> np.uint64(32 * row)).astype(np.int64) % cells + row * cells for row in range(SKETCH_ROWS)])


def repeated_cells(found: DataFrame, cells: int) -> np.ndarray:
    """The count-min sketch of all prefixes, with counts cut at two: True where a cell counts more than one.

    A task sends two bits per cell (counted once, counted more often); these are merged cell range by cell
    range, so one bit per cell reaches the driver however many prefixes there are."""
    part = LEAST_CELLS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH_ROWS * cells, np.uint8)
        for batch in batches:
            which, n = np.unique(_cells(batch.column("left").to_numpy(), cells), return_counts=True)
            total[which] = np.minimum(total[which] + np.minimum(n, 2), 2)
        for at in range(0, len(total), part):
            if total[at:at + part].any():
                yield pa.RecordBatch.from_arrays([pa.array([at]), *(pa.array([np.packbits(total[at:at + part] >= n).tobytes()]) for n in (1, 2))],
                                                 ["at", "once", "more"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        once, more = np.zeros(part // 8, np.uint8), np.zeros(part // 8, np.uint8)
        for o, m in zip(parts["once"], parts["more"]):
            o = np.frombuffer(o, np.uint8)
            more |= np.frombuffer(m, np.uint8) | once & o
            once |= o
        return pd.DataFrame({"at": [parts["at"].iloc[0]], "more": [more.tobytes()]})

    out = np.zeros(SKETCH_ROWS * cells, bool)
    for row in found.select("left").mapInArrow(count, "at long, once binary, more binary").groupBy("at").applyInPandas(merge, "at long, more binary").collect():
        out[row["at"]:row["at"] + part] = np.unpackbits(np.frombuffer(row["more"], np.uint8))
    return out


def _ends(shared: DataFrame) -> DataFrame:
    """For each node where conversations end: the SHA-256 of their ids, ascending and joined by commas.
    The ids of a node are hashed as they stream by in order, so any number of equal conversations fits."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for batch in batches:
            for *key, conv_id in zip(*(batch.column(c).to_pylist() for c in (*NODE, "conv_id"))):
                if key == node:
                    state.update(b",%d" % conv_id)
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(b"%d" % conv_id)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])
                done = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], [*NODE, "ends_sha256"])

    return (shared.where("ends").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(digest, "depth long, left long, right long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations, the root included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's turns are ordered by ``turn``,
    null first, and ties by content. Null roles and texts are empty ones, repeated rows are turns of their own. ``conversations``
    may name further ``conv_id`` that have no turn. No conversation at all gives no node.

    ``conv_id`` is the smallest conversation that starts with the node's turns, ``depth`` their number, ``parent_conv_id``
    the parent's ``conv_id`` (null for the root), ``n_convs`` the conversations, ``n_children`` the children,
    ``n_leaves`` the childless nodes of its subtree, ``saved_tokens`` the bytes of text that the subtree's nodes spare by standing
    for several conversations, and ``ends_sha256`` a digest of the conversations that end there.
    """
    found = cut_lineage(prefixes(turns, conversations))
    cells = min(max(LEAST_CELLS, 1 << (16 * found.count()).bit_length()), MAX_CELLS)
    sketch = found.sparkSession.sparkContext.broadcast(np.packbits(repeated_cells(found, cells)))

    @F.pandas_udf("boolean")
    def may_repeat(digests: pd.Series) -> pd.Series:
        at = _cells(digests.to_numpy(), cells)
        return pd.Series((sketch.value[at >> 3] >> (7 - (at & 7)) & 1).all(axis=0))

    along = Window.partitionBy("conv_id").orderBy("depth")
    # Once a prefix is a conversation's own, all longer ones are. The root is never screened.
    screened = (found.withColumn("seen", (F.col("depth") == 0) | may_repeat("left"))
                .withColumn("shared", F.min("seen").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    screened = cut_lineage(screened.select("*", F.lag("shared").over(along).alias("after_shared"), F.lead("ends").over(along).alias("next_ends"),
                                           F.coalesce(~F.lead("shared").over(along), F.lit(False)).alias("before_own")))
    shared = screened.where("shared").drop("seen", "shared", "after_shared")

    # Each node belongs to its smallest conversation. Sums over a subtree's nodes are then sums over
    # conversations, each of which adds what it owns from the node's depth on.
    owners = shared.groupBy(*NODE).agg(F.min("conv_id").alias("owner"), F.every("ends").alias("childless"))
    owned = shared.join(owners, NODE).withColumn("own", F.col("owner") == F.col("conv_id"))
    whole = Window.partitionBy("conv_id")
    rest = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    members = cut_lineage(owned.select(
        "conv_id", *NODE, "ends", "before_own", "next_ends", F.lag("owner").over(along).alias("parent"), "owner",
        F.sum(F.when(F.col("own"), 0).otherwise(F.col("bytes"))).over(rest).alias("saved"),
        (F.col("before_own") | F.coalesce(F.lead("own").over(along), F.lit(False))).cast("long").alias("children"),
        F.max((F.col("before_own") | (F.col("ends") & F.col("own") & F.col("childless"))).cast("long")).over(whole).alias("leaf")))
    nodes = (members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("parent").alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.sum("children").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
        .join(_ends(members), NODE, "left"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]

    def alone(rows: DataFrame, parent: str) -> DataFrame:
        """Nodes of one conversation only."""
        return rows.select("conv_id", "depth", F.col(parent).alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
                           F.when(F.col("ends"), 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
                           F.lit(0).cast("long").alias("saved_tokens"),
                           F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.lit(NO_ENDS)).alias("ends_sha256"))
    heads = members.where("before_own").select("conv_id", (F.col("depth") + 1).alias("depth"), "owner", F.col("next_ends").alias("ends"))
    tails = screened.where("not shared and not after_shared")
    return (nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).select(*columns)
            .unionByName(alone(heads, "owner")).unionByName(alone(tails, "conv_id")))
