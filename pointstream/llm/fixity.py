"""Audit two replicas of a WARC collection with Merkle trees.

From the top, the tree levels are the root, hash buckets of files (the ``shelf`` column), files,
progressively narrower offset ranges within a file, and records. A node's digest is the SHA-256 of
its children's locations and digests in sorted order. A node's location depends only on file names
and offsets, so corruption changes only the ancestors of the affected records.

Each replica is hashed once, in place, and its tree is stored by level and sorted by location. An
audit reads the two roots and then only the data files holding children of mismatched nodes; it
never reads the archives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from pointstream.arguments import require_at_least
from pointstream.llm.warc import RECORD_SCHEMA
from pointstream.plans.checkpoints import materialize_measured, scratch_table
from pointstream.plans.joins import lookup_join
from pointstream.plans.small_frames import create_small_df

N_BUCKETS = 1_024
RANGE_BYTES = (16 << 20, 128 << 10)

_LOCATION_COLUMNS = ["shelf", "file", "offset"]
_NODES_SCHEMA = "shelf int, file string, offset bigint, digest binary"
_TREE_CONFIG_SCHEMA = "n_shelves int, range_bytes array<bigint>"
_DETAIL_COLUMNS = ["length", "digest", "record_id", "uri"]
_FINDINGS_SCHEMA = (
    "file string, offset bigint, status string, record_id string, uri string,"
    " expected_length bigint, found_length bigint, expected_sha256 string, found_sha256 string"
)


@dataclass(frozen=True)
class MerkleTree:
    """A Merkle tree stored as Parquet. Level 0 is the root and the last level holds the records."""

    spark: SparkSession
    folder: str
    n_shelves: int
    range_bytes: tuple[int, ...]

    @classmethod
    def build(
        cls,
        records: DataFrame,
        folder: str,
        n_shelves: int = N_BUCKETS,
        range_bytes: Sequence[int] = RANGE_BYTES,
    ) -> "MerkleTree":
        """Build a tree from the output of `read_records` and write it to a new folder.

        Each value in ``range_bytes`` must divide the previous one. The narrowest range bounds the
        number of records per node, so group sizes do not grow with file size. Duplicate rows count
        once, a null file or offset is treated as empty or 0, and other columns are ignored.
        """
        require_at_least(
            1, n_shelves=n_shelves, range_bytes=min(range_bytes, default=0)
        )
        if any(wide % narrow for wide, narrow in zip(range_bytes, range_bytes[1:])):
            raise ValueError(
                f"each range must divide the one before, got {range_bytes}"
            )
        tree = cls(records.sparkSession, folder, n_shelves, tuple(range_bytes))
        bucket = pmod(xxhash64("file"), lit(n_shelves)).cast("int").alias("shelf")
        filled_df = records.select("file", "offset", *_DETAIL_COLUMNS).fillna(
            {"file": "", "offset": 0}
        )
        with scratch_table(filled_df.select(bucket, "*"), "records") as leaves:
            tree._write(tree.depth, leaves)
        for level in range(tree.depth, 0, -1):
            child_json = to_json(struct(*_LOCATION_COLUMNS, "digest")).alias("entry")
            sorted_children = sort_array(
                collect_set(struct(*_LOCATION_COLUMNS, child_json))
            )["entry"]
            digest = unhex(
                sha2(concat_ws("\n", lit(level), sorted_children), 256)
            ).alias("digest")
            parents = (
                tree.level(level)
                .groupBy(tree.parent(level).alias("parent"))
                .agg(digest)
            )
            tree._write(level - 1, parents.select("parent.*", "digest"))
        config_df = create_small_df(
            tree.spark, [(n_shelves, list(range_bytes))], _TREE_CONFIG_SCHEMA
        )
        config_df.write.parquet(f"{folder}/shape")
        return tree

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MerkleTree":
        """Load a stored tree. Its config is written last, so an incomplete tree fails to load."""
        n_shelves, range_bytes = (
            spark.read.schema(_TREE_CONFIG_SCHEMA).parquet(f"{folder}/shape").first()
        )
        return cls(spark, folder, n_shelves, tuple(range_bytes))

    @property
    def depth(self) -> int:
        return 3 + len(self.range_bytes)

    def root(self) -> str | None:
        """Return the hex digest of the whole replica, or None if it has no files."""
        row = self.level(0).first()
        return row and row["digest"].hex()

    def level(self, level: int) -> DataFrame:
        schema = f"shelf int, {RECORD_SCHEMA}" if level == self.depth else _NODES_SCHEMA
        return self.spark.read.schema(schema).parquet(self._path(level))

    def parent(self, level: int) -> Column:
        """Return the parent location of each node at ``level``."""
        bucket = col("shelf") if level > 1 else lit(0)
        file = col("file") if level > 2 else lit("")
        offset = expr(
            f"offset - offset % {self.range_bytes[level - 4]}" if level > 3 else "0L"
        )
        return struct(bucket.alias("shelf"), file.alias("file"), offset.alias("offset"))

    def _write(self, level: int, nodes: DataFrame) -> None:
        """Write one level sorted by location, range-partitioning the levels below the buckets."""
        partitioned_df = (
            nodes.repartitionByRange(*_LOCATION_COLUMNS) if level > 1 else nodes
        )
        partitioned_df.sortWithinPartitions(*_LOCATION_COLUMNS).write.parquet(
            self._path(level)
        )

    def _path(self, level: int) -> str:
        return f"{self.folder}/level-{level}"


@dataclass(frozen=True)
class AuditResult:
    """The audit ``findings`` and the number of nodes ``compared`` at each level visited."""

    findings: DataFrame
    compared: list[int]


def audit(expected: MerkleTree, found: MerkleTree) -> AuditResult:
    """Find every record that differs between the ``expected`` and ``found`` replicas.

    A finding has ``file, offset, status, record_id, uri`` and both sides' lengths and digests. The
    status is ``altered`` if the bytes at an offset differ, ``missing`` or ``unexpected`` if only
    one side has a record there, and ``moved`` if the record is intact elsewhere in its file, as
    happens when earlier bytes are inserted or deleted. A record with an unreadable header is
    reported as missing, and the preceding record as altered. Identical or empty replicas produce
    no findings.
    """
    if (expected.n_shelves, expected.range_bytes) != (
        found.n_shelves,
        found.range_bytes,
    ):
        raise ValueError("the two trees were built with different shelves or ranges")
    diff_df, metrics, compared_counts = None, {}, []
    for level in range(expected.depth + 1):
        replica_dfs = []
        for name, tree in (("expected", expected), ("found", found)):
            nodes = tree.level(level)
            if level > 1:
                parents = diff_df.select(struct(*_LOCATION_COLUMNS).alias("parent"))
                nodes = nodes.filter(
                    f"shelf IN ({', '.join(map(str, metrics['shelves']))})"
                )
                nodes = nodes.withColumn("parent", tree.parent(level))
                nodes = lookup_join(
                    nodes, parents, ["parent"], "left_semi", rows=metrics["size"]
                )
            detail_cols = [
                column for column in _DETAIL_COLUMNS if column in nodes.columns
            ]
            replica_dfs.append(
                nodes.select(*_LOCATION_COLUMNS, struct(*detail_cols).alias(name))
            )
        by_location = (
            replica_dfs[0]
            .unionByName(replica_dfs[1], allowMissingColumns=True)
            .groupBy(*_LOCATION_COLUMNS)
        )
        is_mismatch = "NOT expected <=> found"
        diff_df, metrics = materialize_measured(
            by_location.agg(
                F.max("expected").alias("expected"), F.max("found").alias("found")
            ),
            keep=is_mismatch,
            compared="count(*)",
            size=f"count_if({is_mismatch})",
            shelves=f"collect_set(if({is_mismatch}, shelf, NULL))",
        )
        compared_counts.append(metrics["compared"])
        if not metrics["size"]:
            return AuditResult(
                create_small_df(expected.spark, [], _FINDINGS_SCHEMA), compared_counts
            )
    return AuditResult(_classify_differences(diff_df, metrics["size"]), compared_counts)


def _classify_differences(diff_df: DataFrame, n_diffs: int) -> DataFrame:
    """Classify mismatched records as moved, altered, missing or unexpected."""
    flagged_df = diff_df
    for side, other_side in (("expected", "found"), ("found", "expected")):
        other_digests = diff_df.select("file", f"{other_side}.digest").distinct()
        moved_lookup = other_digests.withColumn(f"{side}_moved", lit(True))
        keyed_df = flagged_df.withColumn("digest", col(f"{side}.digest"))
        flagged_df = lookup_join(
            keyed_df, moved_lookup, ["file", "digest"], "left", rows=n_diffs
        ).drop("digest")
    is_missing, is_unexpected = (
        f"({side} IS NOT NULL AND {side}_moved IS NULL)"
        for side in ("expected", "found")
    )
    corruption_status = (
        f"CASE WHEN {is_missing} AND {is_unexpected} THEN 'altered' WHEN {is_missing} THEN 'missing'"
        f" WHEN {is_unexpected} THEN 'unexpected' END"
    )
    statuses = f"explode(array_compact(array({corruption_status}, if(expected_moved, 'moved', NULL))))"
    classified_df = flagged_df.selectExpr("*", f"{statuses} AS status").withColumns(
        {
            "expected": expr("if(status = 'unexpected', NULL, expected)"),
            "found": expr("if(status IN ('altered', 'unexpected'), found, NULL)"),
        }
    )
    return classified_df.selectExpr(
        "file",
        "offset",
        "status",
        "coalesce(expected.record_id, found.record_id) AS record_id",
        "coalesce(expected.uri, found.uri) AS uri",
        "expected.length AS expected_length",
        "found.length AS found_length",
        "lower(hex(expected.digest)) AS expected_sha256",
        "lower(hex(found.digest)) AS found_sha256",
    )
