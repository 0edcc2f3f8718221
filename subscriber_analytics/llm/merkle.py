"""Fixity audit of record archives: Merkle trees over ordered offset ranges.

Every record is hashed once. The records of one archive file are grouped into ranges of
consecutive byte offsets, and ranges into wider ranges, up to one root per file; a node's
digest covers its children's digests in offset order. Two replicas are compared from the roots
down, and only the children of differing nodes are read, so an intact file costs one row.

Rows with equal file and offset form one entry that lists each distinct record with its number
of copies. A NULL file name is a file of its own; a NULL offset counts as offset -1 and a NULL
record as a digest of its own. Two empty replicas agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Manifest:
    """One replica's tree: ``entries`` (a digest per offset) and ``nodes`` of every level."""

    entries: DataFrame
    nodes: DataFrame
    levels: int


def _entries(records: DataFrame, file_col: str, offset_col: str, content_col: str) -> DataFrame:
    """File, offset and digest of what is stored there."""
    digest = F.coalesce(F.sha2(F.col(content_col).cast("binary"), 256), F.lit("missing content"))
    copies = (records.select(F.col(file_col).alias("file"),
                             F.coalesce(F.col(offset_col).cast("long"), F.lit(-1)).alias("offset"),
                             digest.alias("digest"))
              .groupBy("file", "offset", "digest").count())
    return copies.groupBy("file", "offset").agg(_combined(F.concat_ws("x", "digest", "count"), "digest"))


def _combined(item: Column, order: str) -> Column:
    """One digest over ``item`` values in the order of column ``order``."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order), item.alias("item"))))
    return F.sha2(F.array_join(F.transform(ordered, lambda x: x["item"]), ","), 256).alias("digest")


def levels_for(max_offset: int, range_bytes: int, fan_out: int) -> int:
    """Tree levels after which one node covers offsets up to ``max_offset``."""
    levels, span = 1, range_bytes
    while span <= max_offset:
        levels, span = levels + 1, span * fan_out
    return levels


def build_manifest(records: DataFrame, write, levels: int | None = None, file_col: str = "file",
                   offset_col: str = "offset", content_col: str = "content",
                   range_bytes: int = 1 << 20, fan_out: int = 32) -> Manifest:
    """Hash ``records`` into a tree; ``write`` stores a frame and returns it read back.

    ``levels`` fixes the height; replicas to be compared need the same one.
    """
    entries = write(_entries(records, file_col, offset_col, content_col))
    if levels is None:
        top = entries.agg(F.max("offset")).first()[0]
        levels = levels_for(top or 0, range_bytes, fan_out)
    # The offset -1 of unplaced records belongs to the first range.
    node = F.floor(F.greatest("offset", F.lit(0)) / range_bytes)
    level = entries.groupBy("file", node.alias("node")).agg(_combined(F.col("digest"), "offset"))
    nodes = level.withColumn("level", F.lit(0))
    for height in range(1, levels):
        level = (level.withColumnRenamed("node", "child")
                 .groupBy("file", F.floor(F.col("child") / fan_out).alias("node"))
                 .agg(_combined(F.concat_ws(":", "child", "digest"), "child")))
        nodes = nodes.unionByName(level.withColumn("level", F.lit(height)))
    return Manifest(entries, write(nodes), levels)


def _differing(ours: DataFrame, theirs: DataFrame, key: str) -> DataFrame:
    """Keys whose digests differ or exist on one side only, with both digests."""
    left = ours.select(F.col("file"), F.col(key), F.col("digest").alias("expected"))
    right = theirs.select(F.col("file").alias("_file"), F.col(key).alias("_key"),
                          F.col("digest").alias("found"))
    both = left.join(right, left["file"].eqNullSafe(right["_file"]) & (left[key] == right["_key"]), "full")
    return (both.where(~F.col("expected").eqNullSafe(F.col("found")))
            .select(F.when(F.col("expected").isNull(), F.col("_file")).otherwise(F.col("file")).alias("file"),
                    F.coalesce(key, "_key").alias(key), "expected", "found"))


def _under(rows: DataFrame, parent: Column, branches: DataFrame) -> DataFrame:
    """``rows`` whose parent node is one of ``branches``."""
    wanted = branches.select(F.col("file").alias("_file"), F.col("node").alias("_node"))
    return rows.join(wanted, rows["file"].eqNullSafe(wanted["_file"]) & (parent == wanted["_node"]), "left_semi")


def audit(original: Manifest, replica: Manifest, range_bytes: int = 1 << 20,
          fan_out: int = 32) -> DataFrame:
    """One row per offset at which the replica differs: ``altered``, ``missing`` or ``extra``."""
    if original.levels != replica.levels:
        raise ValueError("replicas must be hashed into trees of equal height")
    at = lambda manifest, height: manifest.nodes.where(F.col("level") == height)
    top = original.levels - 1
    branches = _differing(at(original, top), at(replica, top), "node")
    for height in range(top - 1, -1, -1):
        parent = F.floor(F.col("node") / fan_out)
        branches = _differing(_under(at(original, height), parent, branches),
                              _under(at(replica, height), parent, branches), "node")
    leaf = F.floor(F.greatest("offset", F.lit(0)) / range_bytes)
    damage = _differing(_under(original.entries, leaf, branches),
                        _under(replica.entries, leaf, branches), "offset")
    return damage.select("file", "offset", F.when(F.col("found").isNull(), "missing")
                         .when(F.col("expected").isNull(), "extra").otherwise("altered").alias("damage"),
                         "expected", "found")
