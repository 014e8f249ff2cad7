"""Distinguish near-duplicates that lose lines to deduplication from documents that only quote them.

Line deduplication leaves only the most heavily edited lines of a near-duplicate, and these no
longer resemble the original document. However, it records the source of the removed lines. Each
document can therefore be compared with that source on the full texts, with no similarity search.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, isnull, lit

from pointstream.arguments import require_at_least
from pointstream.llm.arrays import iter_text_slices
from pointstream.llm.documents import doc_key, join_doc_attributes
from pointstream.llm.jaccard import SHINGLE_WORDS, THRESHOLD
from pointstream.llm.shingles import compute_shingle_sets
from pointstream.llm.thresholds import as_fraction
from pointstream.plans.checkpoints import materialize_counted
from pointstream.plans.joins import lookup_join

# Approximate number of documents per salt bucket. A source's text is replicated once per bucket.
DOCUMENTS_PER_LOT = 1_000


def drop_contained_documents(
    docs: DataFrame,
    sources: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Remove each document that has at least ``threshold`` of its shingles in its source.

    ``sources`` has at most one ``doc, source`` row per document; see `RepeatedLines.sources`. This
    drops any document whose Jaccard similarity to its source reaches the threshold, as well as
    excerpts of the source. Full texts are compared. Rows with no words or no source in ``docs`` are
    unchanged, duplicate rows are kept or dropped together, and empty input gives empty output.
    """
    require_at_least(1, width=width)
    min_containment = as_fraction("threshold", threshold)
    sources, n_source_rows = materialize_counted(sources)
    salt_counts = sources.groupBy("source").agg(
        expr(f"count(*) DIV {DOCUMENTS_PER_LOT} + 1 AS n_lots")
    )
    salted_candidates = lookup_join(
        sources, salt_counts, ["source"], rows=n_source_rows
    ).selectExpr("doc", "source", "pmod(xxhash64(doc), n_lots) AS lot", "true AS asks")
    replicated_sources = salt_counts.selectExpr(
        "source AS doc", "source", "explode(sequence(0, n_lots - 1))", "false"
    )
    roles = (
        salted_candidates.union(replicated_sources)
        .groupBy("doc")
        .agg(expr("collect_list(struct(source, lot, asks)) AS roles"))
    )
    joined, attrs_col = join_doc_attributes(
        docs.select("doc_id", "text"), roles, 2 * n_source_rows
    )
    texts = joined.select(doc_key(), "text", inline(col(attrs_col)["roles"]))

    def find_contained_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_source = None
        source_shingles = np.empty(0, np.uint64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                is_contained = []
                shingle_sets = compute_shingle_sets(batch["text"][text_slice], width)
                for row, shingles in zip(
                    batch[text_slice].select(["source", "asks"]).to_pylist(),
                    shingle_sets,
                ):
                    if not row["asks"]:
                        current_source = row["source"]
                        source_shingles = shingles
                    is_candidate = row["asks"] and row["source"] == current_source
                    n_shared = (
                        source_shingles.searchsorted(shingles, "right")
                        - source_shingles.searchsorted(shingles)
                    ).sum()
                    is_contained.append(
                        is_candidate
                        and 0 < min_containment * len(shingles) <= int(n_shared)
                    )
                yield batch[text_slice].select(["doc"]).filter(
                    pa.array(is_contained, pa.bool_())
                )

    # Sort the source first in each salt bucket, so only its shingle set has to stay in memory.
    partitioned = texts.repartition("source", "lot").sortWithinPartitions(
        "source", "lot", "asks"
    )
    matches = partitioned.drop("lot").mapInArrow(find_contained_docs, texts.schema[:1])
    contained, n_contained = materialize_counted(
        matches.distinct().withColumn("is_copy", lit(True))
    )
    joined, attrs_col = join_doc_attributes(docs, contained, n_contained)
    return joined.filter(isnull(attrs_col)).drop(attrs_col)
