"""Token totals by source, language and tokenizer version, maintained incrementally from deltas.

Every metric is additive, so an update adds the new row and subtracts the old one. Each batch is
pre-aggregated within its tasks to one row per group, and a commit writes only those rows. Its cost
therefore depends on the batch size, not on the size of the corpus or its history. Each batch is a
Parquet partition named after its id, so any reader can sum them.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    grouping,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from pointstream.filesystem import FileSystemClient
from pointstream.llm.tokens import Tokenizer
from pointstream.plans.small_frames import create_small_df
from pointstream.sinks.folders import atomic_write_path

GROUP = ("source", "lang", "tokenizer")
METRIC_COLUMNS = ("n_docs", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint, n_bytes bigint,"
    " checksum decimal(38, 0), batch_id string"
)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id, source, lang, tokenizer, n_tokens, n_bytes`` per row, including duplicates.

    Texts are never truncated, and a null text counts as 0. Other columns are ignored.
    """
    return docs.select(
        "doc_id",
        "source",
        "lang",
        lit(tokenizer.version).alias("tokenizer"),
        tokenizer.count("text").alias("n_tokens"),
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas that insert rows produced by `count_tokens`."""
    return _build_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas that retract rows. The rows must match those originally inserted."""
    return _build_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas that replace counts. An update may move a document to another group."""
    return build_delete_deltas(before).union(build_insert_deltas(after))


def _build_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    metric_exprs = [
        f"{sign}L * coalesce({name}, 0) AS {name}" for name in ("n_tokens", "n_bytes")
    ]
    return counts.selectExpr(
        "bigint(doc_id) AS doc_id", *GROUP, f"{sign}L AS n_docs", *metric_exprs
    )


class TokenLedger:
    """Token totals stored in ``folder``. Supports a single writer; re-instantiate it to resume."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._files = FileSystemClient(spark, folder)

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch of deltas exactly once, and return whether this call applied it.

        Batches are commutative, so they may arrive in any order. Each partition is written
        atomically, so an interrupted commit is safe to retry. Reusing an id with different rows
        raises an error. An empty batch only records its id. This method can be passed to
        ``writeStream.foreachBatch``.
        """
        partition = f"batch={hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]}"
        row_hash = xxhash64(to_json(struct("doc_id", *GROUP, *METRIC_COLUMNS)))
        batch_totals = deltas.groupBy(
            *[col(name).cast("string") for name in GROUP]
        ).agg(
            *[F.sum(name).alias(name) for name in METRIC_COLUMNS],
            F.sum(row_hash.cast("decimal(38, 0)")).alias("checksum"),
        )
        if self._files.exists(partition):
            stored_checksum, incoming_checksum = (
                df.agg(F.sum("checksum"))
                for df in (self._read(partition), batch_totals)
            )
            if stored_checksum.first() != incoming_checksum.first():
                raise ValueError(
                    f"batch {batch_id} was already committed with other rows"
                )
            return False
        with atomic_write_path(self._files, partition) as staging_path:
            batch_totals.withColumn("batch_id", lit(str(batch_id))).write.parquet(
                staging_path
            )
        return True

    def totals(self) -> DataFrame:
        """Return ``source, lang, tokenizer, n_docs, n_tokens, n_bytes`` for each group.

        A null source or language is a valid grouping key. Fully retracted groups are omitted. If
        deletes arrive before their inserts, the group is negative until the inserts arrive.
        """
        grouped = self._read("batch=*").groupBy(*GROUP)
        totals = grouped.agg(*[F.sum(name).alias(name) for name in METRIC_COLUMNS])
        return totals.filter(" OR ".join(f"{name} != 0" for name in METRIC_COLUMNS))

    def rollup(self) -> DataFrame:
        """Return the totals and subtotals for each tokenizer, labelled by ``level``.

        ``level`` identifies the grouping set: ``source_lang``, ``source``, ``lang`` or ``all``.
        """
        grouping_sets = [
            GROUP,
            ("source", "tokenizer"),
            ("lang", "tokenizer"),
            ("tokenizer",),
        ]
        level_names = array(*map(lit, ("source_lang", "source", "lang", "all")))
        level = level_names[2 * grouping("source") + grouping("lang")].alias("level")
        metric_sums = [F.sum(name).alias(name) for name in METRIC_COLUMNS]
        return (
            self.totals().groupingSets(grouping_sets, *GROUP).agg(level, *metric_sums)
        )

    def _read(self, partition_glob: str) -> DataFrame:
        if not self._files.matches(partition_glob):
            return create_small_df(self.spark, [], _TOTALS_SCHEMA)
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self._files.root}/{partition_glob}"
        )
