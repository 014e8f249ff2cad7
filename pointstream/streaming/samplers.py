"""Streaming samples and frequency sketches backed by Spark's state store."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pointstream.arguments import require_at_least, require_epsilon
from pointstream.operators import reservoir, sticky
from pointstream.streaming.chains import ChainedPipeline
from pointstream.streaming.intake import FeedIngestionJob
from pointstream.streaming.job import BatchJob, FileSinkJob

# Each shard buffers its part of a batch in memory, at 16 bytes per pending row.
ROWS_PER_SHARD = 8_000_000

_SHARD_STATE_SCHEMA = "newest_seq bigint, items array<bigint>, admitted_seqs array<bigint>, lane_cnts array<bigint>"
_SHARD_COLUMNS = ("seq", "item", "admits", "counts")
_COUNTERS_SCHEMA = "n_items bigint, items array<bigint>, est_cnts array<bigint>"


class Reservoir(BatchJob):
    """Reservoir sampling of a ``pos, seq, item`` log, as a streaming aggregation keyed by slot.

    Each batch writes its updated slots to the ``slots`` table, about m ln(N / m) rows in total.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, phi: float, seed: int):
        self.m = reservoir.reservoir_size(phi)
        self.seed = seed
        super().__init__(spark, folder, phi=phi, seed=seed)
        self.slots = self._table(
            "slots", "slot bigint, pos bigint, seq bigint, item bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return reservoir.reservoir_slots(stream, self.m, self.seed)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.slots.write(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the latest ``slot, pos, seq, item`` row for each slot."""
        return reservoir.latest_per_slot(self.slots.read())


class RunningSample(ChainedPipeline):
    """Maintain a uniform sample of ceil(1/phi) occurrences from an unbounded ``seq, item`` stream.

    ``seq`` may have gaps, so occurrences are first assigned consecutive positions. Only the few
    selected for a slot are passed to the `Reservoir`.
    """

    def __init__(self, spark: SparkSession, folder: str, phi: float, seed: int):
        self.reservoir = Reservoir(spark, f"{folder}/reservoir", phi, seed)
        is_sampled = reservoir.random_slot(self.reservoir.m, seed) < self.reservoir.m
        super().__init__(
            FeedIngestionJob(spark, f"{folder}/log", keep=is_sampled), self.reservoir
        )

    def result(self) -> DataFrame:
        return self.reservoir.result().select("seq", "item")


class RunningStickyTable(FileSinkJob):
    """Sticky sampling of a stream of ``n`` ``seq, item`` occurrences, using keyed state.

    Keying state by item would send a hot key to a single task and invoke Python for every long-tail
    item. Instead, occurrences are hash-partitioned into shards (the ``lane`` column), and only the
    few that admit an item are replicated to all shards. Each shard's state holds the admitted items
    and their local counts. Every batch appends the counts it updated, so an item's estimate is the
    sum of its maximum count in each shard.

    There is one shard per shuffle partition, or one per ``rows_per_lane`` of the ``n`` occurrences
    if that gives more. This bounds shard memory even if an entire backlog arrives in one batch.

    Rows may arrive in any order within a batch. A row older than a previous batch fails the job if
    it could have changed the result.
    """

    table, schema = (
        "counts",
        "item bigint, admitted_seq bigint, lane_cnt bigint, lane bigint",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int,
        goal: sticky.StickySamplingParams,
        seed: int,
        rows_per_lane: int = ROWS_PER_SHARD,
    ):
        require_at_least(0, n=n)
        require_at_least(1, rows_per_lane=rows_per_lane)
        self.p, self.seed = goal.probability(n), seed
        super().__init__(
            spark, folder, n=n, seed=seed, rows_per_lane=rows_per_lane, **asdict(goal)
        )
        self.n_lanes = max(self.n_partitions, math.ceil(n / rows_per_lane))

    def in_lanes(self, rows: DataFrame) -> DataFrame:
        """Assign rows to shards, returning ``lane, seq, item, admits, counts``.

        Each occurrence is counted in exactly one shard.
        """
        return (
            rows.where("item IS NOT NULL")
            .select(
                "seq",
                "item",
                (sticky.admission_draw(self.seed) < self.p).alias("admits"),
            )
            .selectExpr("*", f"int(pmod(xxhash64(seq), {self.n_lanes})) AS own")
            .selectExpr(
                "*", f"if(admits, sequence(0, {self.n_lanes - 1}), array(own)) lanes"
            )
            .selectExpr("*", "explode(lanes) AS lane")
            .selectExpr("lane", "seq", "item", "admits", "lane = own AS counts")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        shards = self.in_lanes(stream).groupBy("lane")
        return shards.applyInPandasWithState(
            _update_shard_state,
            self.schema,
            _SHARD_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )

    def result(self) -> DataFrame:
        """Return ``item, admitted_seq, est_cnt``, with counts summed across shards."""
        shard_counts = (
            self.appended().groupBy("item", "admitted_seq", "lane").max("lane_cnt")
        )
        return shard_counts.groupBy("item", "admitted_seq").agg(
            F.sum("max(lane_cnt)").alias("est_cnt")
        )


def _update_shard_state(
    lane: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply a micro-batch to one shard's state and emit the updated counts.

    An item's ``admitted_seq`` can only decrease, so counted rows never need to be retracted. Other
    rows are buffered until the end of the micro-batch, which may still admit their item.
    """
    prev_max_seq, *stored = state.getOption or (None, [], [], [])
    table = _ShardTable(*stored)
    pending = []
    max_seqs = []
    for rows in batches:
        seqs, items, admit_mask, count_mask = (
            rows[name].to_numpy() for name in _SHARD_COLUMNS
        )
        if prev_max_seq is not None and seqs.min() <= prev_max_seq:
            raise ValueError(
                f"seq {seqs.min()} came out of order, after {prev_max_seq}"
            )
        table.admit(seqs[admit_mask], items[admit_mask])
        pending.append(table.count(seqs[count_mask], items[count_mask]))
        max_seqs.append(int(seqs.max()))
    for seqs, items in pending:
        table.count(seqs, items)
    entries = table.entries.reset_index(names="item")
    is_updated = entries.pop("is_raised")
    state.update((max(max_seqs), *(entries[name].tolist() for name in entries)))
    yield entries[is_updated].assign(lane=lane[0])


class _ShardTable:
    """One shard's state. ``entries`` has ``admitted_seq, lane_cnt, is_raised``, indexed by item."""

    def __init__(
        self, items: Sequence[int], seqs: Sequence[int], counts: Sequence[int] | int = 0
    ):
        columns = {"admitted_seq": seqs, "lane_cnt": counts}
        entries = pd.DataFrame(columns, pd.Index(items, np.int64), dtype=np.int64)
        self.entries = entries.assign(is_raised=False)

    def admit(self, seqs: np.ndarray, items: np.ndarray) -> None:
        if len(items):
            by_item = pd.concat(
                [self.entries, _ShardTable(items, seqs).entries]
            ).groupby(level=0)
            self.entries = by_item.max().assign(
                admitted_seq=by_item["admitted_seq"].min()
            )

    def count(
        self, seqs: np.ndarray, items: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count occurrences at or after their item's ``admitted_seq`` and return the rest."""
        indices = self.entries.index.get_indexer(items)
        counted = indices >= 0
        counted[counted] = (
            seqs[counted] >= self.entries["admitted_seq"].to_numpy()[indices[counted]]
        )
        increments = np.bincount(indices[counted], minlength=len(self.entries))
        self.entries["lane_cnt"] += increments
        self.entries["is_raised"] |= increments > 0
        return seqs[~counted], items[~counted]


class UnboundedFrequentItems(FileSinkJob):
    """Find frequent items in a stream of unknown length N using ceil(1/epsilon) counters.

    Each task reduces its partition to at most that many counters, which are merged into the state
    (Misra and Gries, 1982; merged as in Agarwal et al., 2012). Counts are underestimated by at most
    ``epsilon * N``, regardless of row order. Each batch appends one row listing the frequent items
    at the current stream length.
    """

    table, schema = "reports", _COUNTERS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, phi: float, epsilon: float):
        require_epsilon(phi, epsilon)
        super().__init__(spark, folder, phi=phi, epsilon=epsilon)
        self.capacity = math.ceil(1 / epsilon)
        self.min_share = phi - epsilon

    def prepare(self, stream: DataFrame) -> DataFrame:
        summarize = partial(_summarize_partition, capacity=self.capacity)
        merge = partial(
            _merge_counters, capacity=self.capacity, min_share=self.min_share
        )
        items = stream.where("item IS NOT NULL").select("item")
        summaries = items.mapInArrow(
            summarize, f"stream bigint, {_COUNTERS_SCHEMA}"
        ).groupBy("stream")
        return summaries.applyInPandasWithState(
            merge,
            _COUNTERS_SCHEMA,
            _COUNTERS_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )

    def result(self) -> DataFrame:
        """Return ``item, est_cnt, n_items`` from the latest report."""
        latest = self.appended().orderBy(desc("n_items")).limit(1)
        return latest.selectExpr(
            "inline(arrays_zip(items, est_cnts)) (item, est_cnt)", "n_items"
        )


def _summarize_partition(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    n_items, counters = 0, _to_counter_series([], [])
    for batch in batches:
        n_items += len(batch)
        counters = _add_and_prune_counters(
            counters, batch["item"].to_pandas().value_counts(sort=False), capacity
        )
    if n_items:
        summary = {"items": [counters.index.tolist()], "est_cnts": [counters.tolist()]}
        arrays = {
            name: pa.array(value, pa.list_(pa.int64()))
            for name, value in summary.items()
        }
        yield pa.record_batch({"stream": [0], "n_items": [n_items], **arrays})


def _merge_counters(
    key: tuple,
    batches: Iterator[pd.DataFrame],
    state: GroupState,
    capacity: int,
    min_share: float,
) -> Iterator[pd.DataFrame]:
    n_items, *stored = state.getOption or (0, [], [])
    counters = _to_counter_series(*stored)
    for summary in (row for batch in batches for row in batch.itertuples()):
        n_items += summary.n_items
        counters = _add_and_prune_counters(
            counters, _to_counter_series(summary.items, summary.est_cnts), capacity
        )
    state.update((n_items, counters.index.tolist(), counters.tolist()))
    frequent = counters[counters >= min_share * n_items]
    yield pd.DataFrame(
        {
            "n_items": [n_items],
            "items": [frequent.index.tolist()],
            "est_cnts": [frequent.tolist()],
        }
    )


def _to_counter_series(items: list[int], counts: list[int]) -> pd.Series:
    return pd.Series(counts, pd.Index(items, np.int64), np.int64)


def _add_and_prune_counters(
    counters: pd.Series, increments: pd.Series, capacity: int
) -> pd.Series:
    """Sum counts by item, subtract the (capacity + 1)-th largest, and keep the positive ones."""
    totals = (
        pd.concat([counters, increments]).groupby(level=0).sum().nlargest(capacity + 1)
    )
    decremented = totals - totals.iloc[capacity:].sum()
    return decremented[decremented > 0]
