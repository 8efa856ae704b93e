"""Merkle tree fixity audit: verify that two replicas of a WARC collection match, or locate their differences.

The leaves of a replica's tree are its records as stored. Higher levels cover increasingly wide offset ranges
of a file, then the file, then buckets of files, then the root. A node's hash covers the keys and hashes
of its children in order. Trees are stored by level, so each replica can be hashed in place or
compared with an earlier snapshot of its own tree, and an audit descends only where hashes differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    crc32,
    lit,
    pmod,
    sha2,
    shiftright,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from shopscout.llm.corpus import staged
from shopscout.llm.warc import read_segments
from shopscout.sources.scratch import materialize, scratch_scope

# Right shift applied to the offset at each level: ranges of 64 KB, 16 MB and 4 GB, then the whole file.
_LEVEL_SHIFTS = (16, 8, 8, 31)
_FILE_BUCKETS = 4096

RECORD_LEVEL = 0
FILE_LEVEL = len(_LEVEL_SHIFTS)
ROOT_LEVEL = FILE_LEVEL + 2

_NODE_KEYS = ["file", "place"]


def build_merkle_tree(spark: SparkSession, warc_dir: str, tree_dir: str) -> DataFrame:
    """Build a Merkle tree over every byte of the WARC files in ``warc_dir``, write it to a new directory and return it.

    Each node has ``level``, ``file``, ``place`` and ``hash``; a leaf's ``place`` is its byte offset. Unreadable
    segments are also leaves. A directory with no files yields an empty tree.
    """
    with scratch_scope(spark):
        leaves = materialize(
            read_segments(spark, warc_dir).withColumnsRenamed(
                {"offset": "place", "sha256": "hash"}
            )
        )
        levels = [leaves.withColumn("level", lit(RECORD_LEVEL))]
        for level in range(RECORD_LEVEL, ROOT_LEVEL):
            children = sort_array(collect_list(struct(*_NODE_KEYS, "hash"))).alias(
                "children"
            )
            node_hash = unhex(
                sha2(to_json(struct(lit(level).alias("level"), children)), 256)
            ).alias("hash")
            levels.append(
                levels[-1]
                .groupBy(*_parent_keys(level))
                .agg(node_hash)
                .withColumn("level", lit(level + 1))
            )
        tree = reduce(
            lambda acc, level_df: acc.unionByName(level_df, allowMissingColumns=True),
            levels,
        )
        # Each Parquet file holds one level, so readers can use its statistics to skip the other levels.
        tree.write.parquet(tree_dir)
    return read_merkle_tree(spark, tree_dir)


def read_merkle_tree(spark: SparkSession, tree_dir: str) -> DataFrame:
    """Read a tree written by ``build_merkle_tree``."""
    return spark.read.parquet(tree_dir)


def root_hash(tree: DataFrame) -> str | None:
    """Return the replica's root hash as a hex string, or None if it has no files."""
    root = tree.filter(col("level") == ROOT_LEVEL).first()
    return root["hash"].hex() if root else None


def audit_replica(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the leaves that differ between two trees, descending only into subtrees with mismatched hashes.

    Returns ``side`` (primary or replica), ``file``, ``offset``, ``length``, ``record_id``, ``target_uri`` and
    a ``finding`` that classifies the byte range on that side:

    - ``unreadable``: the bytes are not an intact record.
    - ``moved``: the other side's file has the same record at a different offset.
    - ``altered``: the other side's file has an intact record with the same id but different bytes.
    - ``sole_copy``: the record is missing from the other side's file, so this is the copy to restore from.

    Identical replicas, including empty ones, yield no rows. Duplicate records are distinguished by offset.
    """
    all_nodes = primary.withColumn("side", lit("primary")).unionByName(
        replica.withColumn("side", lit("replica"))
    )

    def build() -> DataFrame:
        nodes = all_nodes.filter(col("level") == ROOT_LEVEL)
        for level in reversed(range(RECORD_LEVEL, ROOT_LEVEL)):
            mismatched_parents = materialize(
                _find_mismatches(nodes).select(struct(*_NODE_KEYS).alias("parent"))
            )
            if mismatched_parents.isEmpty():
                return _classify_mismatches(all_nodes.limit(0))
            children = all_nodes.filter(col("level") == level).withColumn(
                "parent", struct(*_parent_keys(level))
            )
            nodes = children.join(mismatched_parents, "parent", "left_semi")
        nodes = materialize(nodes)
        return _classify_mismatches(
            materialize(nodes.join(_find_mismatches(nodes), _NODE_KEYS, "left_semi"))
        )

    return staged(primary.sparkSession, build)


def _parent_keys(level: int) -> list[Column]:
    """Return the parent's ``file`` and ``place`` columns for a node at ``level``."""
    if level < FILE_LEVEL:
        file = col("file")
        position = shiftright("place", _LEVEL_SHIFTS[level])
    elif level == FILE_LEVEL:
        file = lit("")
        position = pmod(crc32(col("file").cast("binary")), lit(_FILE_BUCKETS))
    else:
        file, position = lit(""), lit(0)
    return [file.alias("file"), position.cast("bigint").alias("place")]


def _find_mismatches(nodes: DataFrame) -> DataFrame:
    """Return the keys of nodes that are missing from one side or whose hashes differ."""
    hashes_match = (count("*") == 2) & (F.min("hash") == F.max("hash"))
    return (
        nodes.groupBy(*_NODE_KEYS)
        .agg(hashes_match.alias("agree"))
        .filter("NOT agree")
        .select(*_NODE_KEYS)
    )


def _classify_mismatches(leaves: DataFrame) -> DataFrame:
    def flag_shared_values(key_col: str, flag_col: str) -> DataFrame:
        return leaves.groupBy("file", key_col).agg(
            (F.min("side") != F.max("side")).alias(flag_col)
        )

    finding = (
        when(~col("readable"), "unreadable")
        .when(col("same_bytes"), "moved")
        .when(col("same_id"), "altered")
        .otherwise("sole_copy")
    )
    flagged_leaves = leaves.join(
        flag_shared_values("hash", "same_bytes"), ["file", "hash"], "left"
    )
    flagged_leaves = flagged_leaves.join(
        flag_shared_values("record_id", "same_id"), ["file", "record_id"], "left"
    )
    offset = col("place").alias("offset")
    return flagged_leaves.select(
        "side",
        "file",
        offset,
        "length",
        "record_id",
        "target_uri",
        finding.alias("finding"),
    )
