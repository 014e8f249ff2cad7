"""Evaluation of reservoir and sticky sampling against exact item frequencies."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expm1, expr, floor, log1p

from pointstream.arguments import require_at_least
from pointstream.functions.draws import uniform
from pointstream.functions.literals import double
from pointstream.operators import frequent, reservoir, sticky
from pointstream.operators.sticky import StickySamplingParams
from pointstream.plans.checkpoints import materialize_counted
from pointstream.plans.joins import lookup_join, union_all
from pointstream.plans.ranking import top_rows
from pointstream.plans.small_frames import pinned


def compare_methods(
    histogram: DataFrame,
    sample: DataFrame,
    sticky_table: DataFrame,
    n: int,
    goal: StickySamplingParams,
) -> DataFrame:
    """Compare what a histogram, a reservoir and a sticky table report for the same ``n`` items.

    Columns: ``method, item, is_true_frequent, structure_size, n_reported``. A method that reports
    nothing has one row with a null item.
    """
    # No method reports more than about 1 / (phi - epsilon) items, which bounds the collected sets.
    method_specs = {
        "exact": (histogram, "count(*)", f"try_divide(cnt, {n}) > {double(goal.phi)}"),
        "reservoir": (sample, f"{reservoir.reservoir_size(goal.phi)}L", "true"),
        "sticky": (sticky_table, "count(*)", f"est_cnt >= {double(goal.threshold(n))}"),
    }
    results = union_all(
        df.selectExpr(
            f"'{method}' AS method",
            f"{size_expr} AS structure_size",
            f"collect_set(item) FILTER (WHERE {is_reported}) AS listed",
        )
        for method, (df, size_expr, is_reported) in method_specs.items()
    )
    results = pinned(results)
    return (
        results.withColumn(
            "truth", results.filter("method = 'exact'").select("listed").scalar()
        )
        .selectExpr("*", "explode_outer(listed) AS item")
        .selectExpr(
            "method",
            "item",
            "array_contains(truth, item) AS is_true_frequent",
            "structure_size",
            "bigint(size(listed)) AS n_reported",
        )
    )


def frequent_items_summary(
    items: DataFrame, goal: StickySamplingParams, seed: int
) -> DataFrame:
    """Return ``method, structure_size, n_frequent`` for all three methods on a stored log."""
    n = items.count()
    sample = reservoir.reservoir_sample(items, goal.phi, seed)
    sticky_table = sticky.sticky_counts(items, n, goal, seed)
    report = compare_methods(frequent.item_counts(items), sample, sticky_table, n, goal)
    return report.selectExpr(
        "method", "structure_size", "n_reported AS n_frequent"
    ).distinct()


def sticky_epsilon_sweep(
    items: DataFrame, phi: float, epsilons: Sequence[float], delta: float, seed: int
) -> DataFrame:
    """Measure the sticky table's size and errors for each ``epsilon``, using shared scans.

    Columns: ``epsilon, n_distinct, n_true_frequent, table_size, max_undercount, n_missed,
    n_false_positive``.
    """
    n = items.count()
    sampling_rates = {
        epsilon: StickySamplingParams(phi, epsilon, delta).probability(n)
        for epsilon in epsilons
    }
    variants = ", ".join(
        f"struct({double(epsilon)}, {double(p)})"
        for epsilon, p in sampling_rates.items()
    )
    explode_variants = f"inline(array({variants})) AS (epsilon, p)"

    sampled = sticky.sample_occurrences(items, max(sampling_rates.values()), seed)
    sampled = sampled.selectExpr("*", explode_variants).filter("draw < p")
    sticky_tables = sticky.count_admitted(
        items, sticky.first_admissions(sampled, ["epsilon"])
    ).drop("cnt")
    histograms = frequent.item_counts(items).selectExpr("*", explode_variants)
    return (
        lookup_join(histograms, sticky_tables, ["epsilon", "item"], "left")
        .selectExpr(
            "*",
            f"try_divide(cnt, {n}) > {double(phi)} AS frequent",
            f"coalesce(est_cnt, 0) >= ({double(phi)} - epsilon) * {n} AS reported",
        )
        .groupBy("epsilon")
        .agg(
            expr("count(*) AS n_distinct"),
            expr("count_if(frequent) AS n_true_frequent"),
            expr("count(est_cnt) AS table_size"),
            expr("max(cnt - coalesce(est_cnt, 0)) AS max_undercount"),
            expr("count_if(frequent AND NOT reported) AS n_missed"),
            expr("count_if(reported AND NOT frequent) AS n_false_positive"),
        )
    )


def sampler_detection_rates(
    items: DataFrame, goal: StickySamplingParams, min_share: float, runs: int, seed: int
) -> DataFrame:
    """Count how many independent ``runs`` of each sampler report each item above ``min_share``.

    Columns: ``item, cnt, is_true_frequent, reservoir_runs, sticky_runs``. All runs share the same
    scans of the log.
    """
    require_at_least(1, runs=runs)
    items = items.select("seq", "item")
    n = items.count()
    common_items, n_common = materialize_counted(
        frequent.true_frequent_items(items, min_share)
    )
    reservoirs = _sample_reservoir_runs(
        items, n, min(n, reservoir.reservoir_size(goal.phi)), runs, seed
    )

    occurrences = lookup_join(items, common_items, ["item"], "left_semi", rows=n_common)
    sampled = _draws_below(occurrences, goal.probability(n), runs, seed, "sticky runs")
    sticky_tables = sticky.count_admitted(
        items, sticky.first_admissions(sampled, ["run"])
    )
    detections = [
        common_items,
        reservoirs.select("item", "run")
        .distinct()
        .selectExpr("item", "run AS reservoir_run"),
        sticky.sticky_frequent_items(sticky_tables, n, goal).selectExpr(
            "item", "run AS sticky_run"
        ),
    ]
    return (
        union_all(detections)
        .groupBy("item")
        .agg(
            expr("max(cnt) AS cnt"),
            expr(f"max(cnt / n_items) > {double(goal.phi)} AS is_true_frequent"),
            expr("count(reservoir_run) AS reservoir_runs"),
            expr("count(sticky_run) AS sticky_runs"),
        )
        .filter("cnt IS NOT NULL")
    )


def _sample_reservoir_runs(
    items: DataFrame, n: int, m: int, runs: int, seed: int
) -> DataFrame:
    """Return the ``m`` lowest draws per run, raising the cutoff until every run has enough."""
    cutoff = (m + 6 * math.sqrt(m) + 20) / max(n, 1)
    while True:
        candidates = _draws_below(items, cutoff, runs, seed, "reservoir runs")
        samples, n_sampled = materialize_counted(
            top_rows(candidates, ["draw", "seq"], m, ["run"])
        )
        if n_sampled == m * runs or cutoff > 1:
            return samples
        cutoff *= 4


def _draws_below(
    items: DataFrame, cutoff: float, runs: int, seed: int, salt: str
) -> DataFrame:
    """Generate an independent uniform ``draw`` per occurrence and ``run``; keep those <= ``cutoff``.

    Each occurrence's minimum draw is sampled first, from the distribution of the minimum of
    ``runs`` uniforms. Only the few occurrences whose minimum passes the cutoff need their remaining
    draws, which are uniform above that minimum.
    """
    min_draw_cols = {
        "lowest": -expm1(log1p(-uniform(seed, f"{salt} lowest", "seq")) / runs),
        "lowest_run": floor(uniform(seed, f"{salt} lowest run", "seq") * runs),
    }
    return (
        items.withColumns(min_draw_cols)
        .filter(f"lowest <= {double(cutoff)}")
        .selectExpr("*", f"explode(sequence(0, {runs - 1})) AS run")
        .withColumn("above", uniform(seed, salt, "seq", "run"))
        .selectExpr(
            "run",
            "seq",
            "item",
            "lowest + if(run = lowest_run, 0, above * (1 - lowest)) AS draw",
        )
        .filter(f"draw <= {double(cutoff)}")
    )
