"""Frequency analyses of the stored log ``item_feed``."""

from pyspark.sql import DataFrame, SparkSession

from pointstream.jobs import channel_samples
from pointstream.operators import evaluation, frequent, reservoir, sticky
from pointstream.plans.checkpoints import new_work_dir
from pointstream.sources.tables import read_items, read_table

PHI = 0.02
STICKY_PARAMS = sticky.StickySamplingParams(PHI, epsilon=0.01, delta=0.0001)
SAMPLE_PHI = 0.001
SEED = 42


def get_prefix_length(n_items: int) -> int:
    """Return the prefix length used by the analyses of a stream's first n items."""
    return 4 * n_items // 5


def item_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each item's exact count and share of the log."""
    return frequent.item_shares(read_items(spark, sf_dir))


def true_frequent_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the items whose share of the log exceeds PHI."""
    return frequent.true_frequent_items(read_items(spark, sf_dir), PHI).drop("n_items")


def top_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most common items and their cumulative share, to help choose a threshold."""
    return frequent.top_items(read_items(spark, sf_dir), 100)


def first_n_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exactly the first four fifths of the log, even though ``seq`` has gaps."""
    items = read_items(spark, sf_dir).select("seq", "item")
    return frequent.first_n_items(items, get_prefix_length(items.count()))


def frequent_items_per_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each channel's frequent items using per-channel thresholds."""
    channels = read_table(spark, sf_dir, "item_channels")
    return frequent.frequent_items_per_channel(read_items(spark, sf_dir), channels)


def frequent_items_by_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the frequent items in each prefix of the log, in 10% increments."""
    by_length = frequent.frequent_items_by_length(
        read_items(spark, sf_dir), PHI, parts=10
    )
    return by_length.withColumnRenamed("part", "tenth")


def frequent_item_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the items that entered or left the frequent set on each day."""
    return frequent.frequent_item_changes(read_items(spark, sf_dir), PHI)


def approx_distinct_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct items, per channel and overall."""
    return frequent.approx_distinct_items(read_items(spark, sf_dir))


def reservoir_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a uniform sample of 1,000 rows."""
    return reservoir.reservoir_sample(read_items(spark, sf_dir), SAMPLE_PHI, SEED)


def reservoir_frequent_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each distinct item in a 500-row sample as a true or false positive."""
    return reservoir.reservoir_frequent_items(read_items(spark, sf_dir), 0.002, SEED)


def merge_channel_reservoirs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save a sample per channel, then merge them into a uniform sample over all channels."""
    work_dir = new_work_dir(spark, "channel-samples")
    channel_samples.save_samples(read_items(spark, sf_dir), work_dir, 2000, SEED)
    return channel_samples.merge_samples(spark, work_dir)


def sticky_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the log as a small sticky-sampling table whose counts are lower bounds."""
    items = read_items(spark, sf_dir)
    return sticky.sticky_counts(items, items.count(), STICKY_PARAMS, SEED)


def sticky_frequent_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the items that sticky sampling reports as frequent."""
    items = read_items(spark, sf_dir)
    n_items = items.count()
    counts = sticky.sticky_counts(items, n_items, STICKY_PARAMS, SEED)
    return sticky.sticky_frequent_items(counts, n_items, STICKY_PARAMS).select(
        "item", "est_cnt"
    )


def label_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each item reported by sticky sampling as a true or false positive."""
    estimates = sticky_frequent_items(spark, sf_dir).select("item")
    return frequent.label_estimates(estimates, true_frequent_items(spark, sf_dir), PHI)


def sticky_frequent_items_per_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run sticky sampling with per-channel parameters and label true and false positives."""
    channels = read_table(spark, sf_dir, "item_channels")
    return sticky.sticky_frequent_items_per_channel(
        read_items(spark, sf_dir), channels, SEED
    )


def sticky_epsilon_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the memory/accuracy trade-off: sticky table size and errors for each epsilon."""
    items = read_items(spark, sf_dir)
    epsilons = (0.002, 0.005, 0.01, 0.015)
    return evaluation.sticky_epsilon_sweep(
        items, PHI, epsilons, STICKY_PARAMS.delta, SEED
    )


def sampler_detection_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how often each item with a share above 0.5% is reported in 100 runs per sampler."""
    params = sticky.StickySamplingParams(PHI, epsilon=0.01, delta=0.1)
    return evaluation.sampler_detection_rates(
        read_items(spark, sf_dir), params, 0.005, 100, SEED
    )


def frequent_items_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each method's state size and number of reported items over the whole log."""
    return evaluation.frequent_items_summary(
        read_items(spark, sf_dir), STICKY_PARAMS, SEED
    )
