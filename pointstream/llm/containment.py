"""Set containment join used by decontamination to find edited copies of whole benchmark items.

An item is a set of n shingles, and it matches if an item-length window of a document contains T of
them. With shingles sorted by ascending document frequency, one of those T must be among the item's
first n - T + 1, so only that prefix is joined (prefix filtering). A prompt shared by many items and
documents sorts last and generates no candidates.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, desc_nulls_last, expr, row_number

from pointstream.llm.thresholds import ceil_product_sql
from pointstream.plans.checkpoints import materialize, materialize_counted
from pointstream.plans.joins import lookup_join, salted_join


def find_contained_items(
    items: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``doc, item, start, containment`` where a window contains ``threshold`` of an item.

    ``items`` has distinct ``item, span, shingle`` rows, where ``span`` is the number of shingle
    positions in the item. ``postings`` has a ``doc, position, shingle`` row for each occurrence of
    those shingles. ``start`` is the first word of the best window; ties go to the earliest.
    """
    doc_shingles = materialize(
        postings.groupBy("doc", "shingle").agg(
            expr("sort_array(collect_set(position)) places")
        )
    )
    doc_freqs, n_shingles = materialize_counted(
        doc_shingles.groupBy("shingle").agg(count("*").alias("n_docs"))
    )

    def rank_by_frequency(sets: DataFrame, id_col: str) -> DataFrame:
        """Add each set's ``size`` and ``left``, the number of shingles from this one to the end."""
        set_window = Window.partitionBy(id_col)
        desc_window = set_window.orderBy(desc_nulls_last("n_docs"), desc("shingle"))
        return lookup_join(
            sets, doc_freqs, ["shingle"], "left", rows=n_shingles
        ).withColumns(
            {
                "size": count("*").over(set_window),
                "left": row_number().over(desc_window),
            }
        )

    tokens, n_tokens = materialize_counted(
        rank_by_frequency(items, "item")
        .filter("n_docs IS NOT NULL")
        .selectExpr(
            "* EXCEPT (n_docs)", f"{ceil_product_sql('size', threshold)} AS needed"
        )
    )
    prefixes = tokens.filter("left >= needed").select("shingle", "item", "needed")
    # Length and positional filters: the document needs enough shingles, both in total and
    # remaining from the first shared one.
    candidates = lookup_join(
        rank_by_frequency(doc_shingles.drop("places"), "doc"),
        prefixes,
        ["shingle"],
        condition="size >= needed AND left >= needed",
        rows=n_tokens,
    )
    pairs = materialize(candidates.select("doc", "item").distinct())
    pair_shingles = lookup_join(pairs, tokens.drop("left"), ["item"], rows=n_tokens)
    return _best_windows(salted_join(pair_shingles, doc_shingles, ["doc", "shingle"]))


def _best_windows(shared: DataFrame) -> DataFrame:
    """Find each candidate pair's best window by sliding over the ``places`` of its shared shingles.

    Each occurrence of a shingle emits an enter (+1) and an exit (-1) event, and cannot enter before
    the previous occurrence has exited. The running sum is therefore the exact number of distinct
    shingles in the window.
    """
    enter_sql = "struct(greatest(place - span + 1, get(places, i - 1) + 1, 0) AS start, 1 AS change)"
    exit_sql = "struct(place + 1 AS start, -1 AS change)"
    events = shared.selectExpr(
        "doc",
        "item",
        "size",
        "needed",
        f"inline(flatten(transform(places, (place, i) -> array({enter_sql}, {exit_sql}))))",
    )
    overlap = F.sum("change").over(Window.partitionBy("doc", "item").orderBy("start"))
    return (
        events.withColumn("overlap", overlap)
        .filter("overlap >= needed")
        .groupBy("doc", "item")
        .agg(
            expr("max_by(start, struct(overlap, -start)) AS start"),
            expr("max(overlap / size) AS containment"),
        )
    )
