"""Remove exact and near-duplicate lines across a corpus, based on word-level edit distance.

Lines are matched with a deletion-neighborhood join that uses hashed variants as join keys. Each
line is first compared with the earliest line for each key, and with the other earlier lines only
if that finds no match.

A short line's variants are all the ways to place ``max_edits`` wildcards in it, each either
replacing a word or inserted between two words. Lines that share a variant are all near-duplicates
of each other, so even a template with a billion instances takes linear work. A long line may differ
by k edits and would have about n^k variants, so it emits variants of its segments instead; see
`SegmentVariants`.

Many long lines can share a segment without being near-duplicates, which skews the join. To avoid
comparing all pairs under such a hot key, each line is compared only with lines that contain one of
its k + 1 rarest word blocks, as any near-duplicate must.

Two lossless steps run first. Identical lines are deduplicated. Then each line emits a few anchors
(word spans), chosen so that near-duplicates share at least one, and lines with no shared anchor
are pruned from the search.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    row_number,
    sequence,
    split,
    struct,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from pointstream.arguments import require_at_least
from pointstream.llm.arrays import splitmix64_mix, iter_text_slices, hash_words
from pointstream.llm.documents import (
    doc_key,
    let,
    whitespace_words,
    join_doc_attributes,
    expand_struct,
)
from pointstream.llm.edit_variants import (
    SegmentVariants,
    variant_hashes,
    is_within_edit_distance,
)
from pointstream.llm.line_stretches import LineAnchors
from pointstream.plans.checkpoints import (
    materialize,
    materialize_counted,
    materialize_measured,
    scratch_table,
)
from pointstream.plans.joins import lookup_join, salted_join
from pointstream.plans.ranking import with_positions

MAX_EDITS = 1
# Below this length, lines that differ by one word are mostly unrelated.
MIN_WORDS = 5
WORDS_PER_EDIT = 20

# A variant key shared by more than this many lines is treated as skewed.
CROWD_SIZE = 32

_SLICE_BYTES = 1 << 20
_KEYS_PER_BATCH = 500_000
_LINE_SIGNATURE_COLUMNS = ("n_words", "parity", "end_words", "head", "tail")
_LINE_SCHEMA = (
    "line_no int, n_words int, high bigint, low bigint, stretches array<bigint>"
)


@dataclass(frozen=True)
class _EditDistanceBound:
    """The maximum word edit distance at which two lines count as near-duplicates."""

    max_edits: int
    min_words: int
    words_per_edit: int

    @property
    def long_from(self) -> int:
        """Minimum word count at which a line can match another more than ``max_edits`` away."""
        return (self.max_edits + 1) * (self.words_per_edit - 1)

    @property
    def short_below(self) -> int:
        """Minimum word count at which a line can only match long lines."""
        return self.long_from + self.max_edits

    @property
    def block_words(self) -> int:
        """Words per block, sized to give several blocks per edit so rare ones can be selected."""
        return max(self.words_per_edit // 5, 1)

    def holds(self, a: Sequence[str], b: Sequence[str]) -> bool:
        return is_within_edit_distance(
            a, b, max(self.max_edits, max(len(a), len(b)) // self.words_per_edit)
        )


def remove_duplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_words: int = MIN_WORDS,
    words_per_edit: int = WORDS_PER_EDIT,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines, n_exact, n_near``.

    Lines are split on ``\\n`` and compared as word sequences, ignoring whitespace differences. A
    line is removed if an earlier line has the same words (``n_exact``), or otherwise if it is a
    near-duplicate of an earlier line and both have at least ``min_words`` words (``n_near``).
    Near-duplicates differ by at most ``max_edits`` word edits, or by one edit per
    ``words_per_edit`` words of the longer line, whichever is greater. If ``max_edits`` is 0, only
    exact duplicates are removed. The earlier line may itself be removed. Lines are ordered by
    ``doc_id``, then by position in the text; different texts with the same id are ordered by their
    hash. ``n_lines`` is the number of non-blank lines before deduplication.

    Blank lines are always kept, so null and empty texts are unchanged. Duplicate rows are treated
    as one document and get the same result. Lines are compared in full, regardless of length.
    Empty input produces empty output.
    """
    return find_duplicate_lines(
        docs, max_edits, min_words, words_per_edit
    ).removed_from(docs)


@dataclass(frozen=True)
class DuplicateLines:
    """The ``size`` lines to remove, stored as one ``doc, exact, near, source`` row per document."""

    by_document: DataFrame
    size: int

    def removed_from(self, docs: DataFrame) -> DataFrame:
        """Return the `remove_duplicate_lines` result for some or all of the searched documents."""
        joined, attrs_col = join_doc_attributes(
            docs, self.by_document.drop("source"), self.size
        )
        result = let(
            split("text", "\n"), lambda lines: _remove_lines(lines, col(attrs_col))
        )
        return expand_struct(joined, result, attrs_col)

    def sources(self) -> DataFrame:
        """Return ``doc, source``: the origin of each document's longest cross-document duplicate."""
        return self.by_document.select("doc", "source").where("source IS NOT NULL")


def find_duplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_words: int = MIN_WORDS,
    words_per_edit: int = WORDS_PER_EDIT,
) -> DuplicateLines:
    """Find the lines that `remove_duplicate_lines` would remove."""
    require_at_least(0, max_edits=max_edits)
    require_at_least(max_edits + 1, min_words=min_words)
    require_at_least(3, words_per_edit=words_per_edit)
    bound = _EditDistanceBound(max_edits, min_words, words_per_edit)
    texts = docs.select("doc_id", "text")
    with scratch_table(_build_line_index(texts, bound), "lines") as lines:
        with_first = _with_first_occurrence(lines)
        exact_duplicates = with_first.where("place != first")
        duplicates = exact_duplicates.selectExpr(
            "place", "n_words", "first.doc AS source", "true AS exact"
        )
        if max_edits:
            near_duplicates = _find_near_duplicate_lines(
                texts, with_first.where("place = first"), bound
            )
            duplicates = duplicates.union(
                near_duplicates.selectExpr(
                    "place", "n_words", "source", "false AS exact"
                )
            )
        longest_line_expr = (
            "min(struct(-n_words, source)) FILTER (WHERE source != place.doc)"
        )
        by_document, metrics = materialize_measured(
            duplicates.groupBy("place.doc").agg(
                expr("collect_set(place.line_no) FILTER (WHERE exact) AS exact"),
                expr("collect_set(place.line_no) FILTER (WHERE NOT exact) AS near"),
                expr(longest_line_expr)["source"].alias("source"),
            ),
            size="sum(size(exact) + size(near))",
        )
    return DuplicateLines(by_document, metrics["size"] or 0)


def _remove_lines(lines: Column, found: Column) -> Column:
    retained_line_nos = array_except(
        sequence(lit(0), F.size(lines) - 1), concat(found["exact"], found["near"])
    )
    deduped_text = array_join(
        transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )

    def count(values: Column) -> Column:
        return coalesce(array_size(values), lit(0)).cast("bigint")

    return struct(
        when(found.isNull(), col("text")).otherwise(deduped_text).alias("text"),
        count(F.filter(lines, lambda line: line.rlike(r"\S"))).alias("n_lines"),
        count(found["exact"]).alias("n_exact"),
        count(found["near"]).alias("n_near"),
    )


def _build_line_index(texts: DataFrame, bound: _EditDistanceBound) -> DataFrame:
    """Return ``place, n_words, stretches`` and a 128-bit hash ``high, low`` per non-blank line."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                yield _fingerprint_lines(batch[row_slice], bound)

    keyed = texts.select(doc_key(), "text")
    schema = f"doc {keyed.schema['doc'].dataType.simpleString()}, {_LINE_SCHEMA}"
    fingerprints = keyed.mapInArrow(fingerprint_batches, schema)
    return fingerprints.selectExpr(
        "struct(doc, line_no) AS place", "* EXCEPT (doc, line_no)"
    )


def _fingerprint_lines(
    docs: pa.RecordBatch, bound: _EditDistanceBound
) -> pa.RecordBatch:
    lines_by_doc = pc.split_pattern(docs["text"].fill_null("").cast(pa.string()), "\n")
    trimmed = pc.ascii_trim_whitespace(lines_by_doc.flatten())
    non_blank_indices = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    doc_indices = pc.list_parent_indices(lines_by_doc).to_numpy()[non_blank_indices]
    lines = pc.ascii_split_whitespace(trimmed.take(non_blank_indices))
    normalized = (
        pc.binary_join(lines, " ").cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    digests = np.frombuffer(b"".join(map(xxh3_128_digest, normalized)), np.int64)
    return pa.record_batch(
        {
            "doc": docs["doc"].take(doc_indices),
            "line_no": (
                non_blank_indices - lines_by_doc.offsets.to_numpy()[doc_indices]
            ).astype(np.int32),
            "n_words": pc.list_value_length(lines),
            "high": digests[::2],
            "low": digests[1::2],
            "stretches": _compute_anchor_hashes(lines, bound),
        }
    )


def _compute_anchor_hashes(
    lines: pa.ListArray, bound: _EditDistanceBound
) -> pa.ListArray:
    if not bound.max_edits:
        return pa.nulls(len(lines), pa.list_(pa.int64()))
    anchors = LineAnchors(lines)
    short_anchors = anchors.of_short_lines(
        bound.min_words, bound.short_below, bound.max_edits
    )
    long_anchors = anchors.of_long_lines(
        max(bound.long_from, bound.min_words), bound.words_per_edit
    )
    line_indices, hashes = map(np.concatenate, zip(long_anchors, *short_anchors))
    distinct = pd.DataFrame(
        {"line": line_indices, "hash": hashes.view(np.int64)}
    ).drop_duplicates()
    line_indices, hashes = distinct.sort_values("line", kind="stable").to_numpy().T
    return pa.ListArray.from_arrays(
        np.searchsorted(line_indices, np.arange(len(lines) + 1)), hashes
    )


def _with_first_occurrence(lines: DataFrame) -> DataFrame:
    """Add ``first``, the ``place`` of the earliest line with the same words."""
    join_keys = ["high", "low"]
    duplicate_keys, n_keys = materialize_counted(
        lines.groupBy(*join_keys).count().where("count > 1").drop("count")
    )
    occurrences = lookup_join(
        lines.select("place", *join_keys),
        duplicate_keys,
        join_keys,
        "left_semi",
        rows=n_keys,
    )
    first_occurrences = materialize(
        occurrences.groupBy(*join_keys).agg(F.min("place").alias("first"))
    )
    joined = lookup_join(lines, first_occurrences, join_keys, "left", rows=n_keys)
    return joined.withColumn("first", coalesce("first", "place"))


def _find_near_duplicate_lines(
    texts: DataFrame, distinct_lines: DataFrame, bound: _EditDistanceBound
) -> DataFrame:
    """Return `_confirmed` rows for distinct lines that are near-duplicates of an earlier line."""
    candidates, _ = with_positions(
        _get_candidate_lines(texts, distinct_lines), ["place"]
    )
    with scratch_table(
        _generate_variant_keys(candidates, bound), "line-variants"
    ) as variants:
        earliest_matches = materialize(_with_earliest_match(variants))
        resolved = materialize(
            _confirmed(earliest_matches.select("earlier", "pos"), candidates, bound)
        )
        unresolved, metrics = materialize_measured(
            _filter_unresolved(
                earliest_matches.where("holders > 2").drop("earlier"), resolved
            ),
            size="count(*)",
            n_crowded=f"count_if(holders > {CROWD_SIZE})",
        )
        if not metrics["size"]:
            return resolved
        variant_index = variants.selectExpr("key", "pos AS earlier")
        non_skewed = unresolved.where(f"holders <= {CROWD_SIZE}")
        fallback_pairs = lookup_join(
            variant_index,
            non_skewed,
            ["key"],
            condition="earlier < pos",
            rows=metrics["size"],
        )
        resolved = resolved.union(
            _confirmed(fallback_pairs.select("earlier", "pos"), candidates, bound)
        )
        if metrics["n_crowded"]:
            skewed = unresolved.where(f"holders > {CROWD_SIZE}")
            skewed_variants = lookup_join(
                variants, skewed.select("key").distinct(), ["key"], "left_semi"
            )
            skewed_lines = lookup_join(
                candidates,
                skewed_variants.select("pos").distinct(),
                ["pos"],
                "left_semi",
            )
            resolved = resolved.union(
                _match_skewed_lines(materialize(skewed_lines), skewed, bound)
            )
    return resolved


def _generate_variant_keys(lines: DataFrame, bound: _EditDistanceBound) -> DataFrame:
    """Return ``key, pos, own``. All variants are indexed, but only ``own`` ones are probe keys."""
    segments = SegmentVariants(max(bound.words_per_edit // 2, 2))

    def hash_variants(words: Sequence[bytes]) -> Iterator[tuple[np.ndarray, int]]:
        if len(words) < bound.short_below:
            yield from (
                (hashes, 1) for hashes in variant_hashes(words, bound.max_edits)
            )
        if len(words) >= bound.long_from:
            yield from zip(
                segments.of(words, len(words) // (bound.words_per_edit - 1)), (1, 0)
            )

    return _explode_line_keys(lines, hash_variants, "own")


def _with_earliest_match(variants: DataFrame) -> DataFrame:
    """Return ``key, pos, earlier, holders`` for probe keys shared with an earlier line."""
    shared_keys = (
        variants.groupBy("key")
        .agg(
            F.min("pos").alias("earlier"),
            F.count("*").alias("holders"),
            expr("max(pos * own) AS latest"),
        )
        .where("earlier < latest")
        .drop("latest")
    )
    probes = variants.where("own = 1").drop("own")
    return lookup_join(probes, shared_keys, ["key"], condition="earlier < pos")


def _filter_unresolved(rows: DataFrame, resolved: DataFrame) -> DataFrame:
    return lookup_join(rows, resolved.select("pos").distinct(), ["pos"], "left_anti")


def _match_skewed_lines(
    crowd: DataFrame, unresolved: DataFrame, bound: _EditDistanceBound
) -> DataFrame:
    """Return `_confirmed` rows for ``unresolved`` lines that match an earlier line in ``crowd``."""
    unresolved_lines = lookup_join(
        crowd, unresolved.select("pos").distinct(), ["pos"], "left_semi"
    )
    probes = materialize(_select_rarest_blocks(unresolved_lines, crowd, bound))
    # Verify the likeliest matches first to avoid comparing all pairs in a near-duplicate cluster.
    resolved = materialize(_confirmed(_first_occurrence_pairs(probes), crowd, bound))
    remaining_pairs = _block_candidate_pairs(
        crowd, _filter_unresolved(probes, resolved), bound
    )
    return resolved.union(_confirmed(remaining_pairs, crowd, bound))


def _generate_blocks(
    lines: DataFrame, bound: _EditDistanceBound, every_shift: bool = False
) -> DataFrame:
    """Hash each line's non-overlapping blocks, or its distinct sliding windows if ``every_shift``.

    Each row includes the line's signature. Every word flips one of the 64 bits of ``parity``,
    selected by its hash. ``head`` and ``tail`` are computed the same way from the first and last
    ``end_words`` words.
    """
    width = bound.block_words
    weights = splitmix64_mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)

    def hash_blocks(words: Sequence[bytes]) -> Iterator[tuple]:
        word_hashes = hash_words(words)
        block_hashes = np.correlate(word_hashes, weights)
        bits = 1 << (word_hashes.view(np.int64) & 63)
        end_words = 1 << (len(words).bit_length() - 2)
        parity, *end_parities = map(
            np.bitwise_xor.reduce, (bits, bits[:end_words], bits[-end_words:])
        )
        keys = np.unique(block_hashes) if every_shift else block_hashes[::width]
        yield keys, len(words), parity, end_words, *end_parities

    return _explode_line_keys(lines, hash_blocks, *_LINE_SIGNATURE_COLUMNS)


def _select_rarest_blocks(
    lines: DataFrame, crowd: DataFrame, bound: _EditDistanceBound
) -> DataFrame:
    """Select each line's probe blocks, along with the ``first`` line that contains each block.

    These are the k + 1 rarest blocks, excluding those that occur in no earlier line. Any earlier
    near-duplicate must contain one of them. A match can be longer by one word per edit, so k is the
    line's word count divided by (``words_per_edit`` - 1).
    """
    shared_blocks = (
        _generate_blocks(crowd, bound, every_shift=True)
        .groupBy("key")
        .agg(F.count("*").alias("holders"), F.min("pos").alias("first"))
        .where("holders > 1")
    )
    matched_blocks = salted_join(
        _generate_blocks(lines, bound), shared_blocks, ["key"], condition="first < pos"
    )
    frequency_window = Window.partitionBy("pos").orderBy(desc("holders"), "key")
    skip_count_expr = (
        f"n_words DIV {bound.block_words} - n_words DIV {bound.words_per_edit - 1} - 1"
    )
    ranked = matched_blocks.withColumn("rank", row_number().over(frequency_window))
    return ranked.where(f"rank > {skip_count_expr}").drop("holders", "rank").distinct()


def _first_occurrence_pairs(probes: DataFrame) -> DataFrame:
    """Return ``earlier, pos`` pairs for the likeliest matches of each probe.

    These are the first line that contains the block and the first line of equal length that
    probes for it.
    """
    join_keys = ["key", "n_words"]
    first_probes = probes.groupBy(*join_keys).agg(F.min("pos").alias("earlier"))
    same_length_pairs = lookup_join(
        probes, first_probes, join_keys, condition="earlier < pos"
    )
    return same_length_pairs.select("earlier", "pos").union(
        probes.select("first", "pos")
    )


def _block_candidate_pairs(
    lines: DataFrame, probes: DataFrame, bound: _EditDistanceBound
) -> DataFrame:
    """Return ``earlier, pos`` pairs that share a probe block and pass the signature filter.

    A substitution flips at most two parity bits. An insertion or deletion flips one and changes the
    length by one. No edit flips more than two bits across ``head`` and ``tail`` combined, which
    filters out lines that have the same words in a different order.
    """
    suffixed_cols = [f"{name}_held" for name in _LINE_SIGNATURE_COLUMNS]
    block_index = _generate_blocks(lines, bound, every_shift=True).toDF(
        "key", "earlier", *suffixed_cols
    )
    max_length = "greatest(n_words, n_words_held)"
    max_flips = (
        f"2 * greatest({bound.max_edits}, {max_length} DIV {bound.words_per_edit})"
    )
    signature_filter = (
        f"bit_count(parity ^ parity_held) + abs(n_words - n_words_held) <= {max_flips} AND"
        " (end_words != end_words_held"
        f" OR bit_count(head ^ head_held) + bit_count(tail ^ tail_held) <= {max_flips})"
    )
    pairs = lookup_join(
        block_index, probes, ["key"], condition=f"earlier < pos AND {signature_filter}"
    )
    return pairs.select("earlier", "pos")


def _confirmed(
    pairs: DataFrame, suspects: DataFrame, bound: _EditDistanceBound
) -> DataFrame:
    """Verify candidate pairs by full-line edit distance.

    Return ``pos, place, n_words, source`` for the later line of each pair within the bound.
    """
    earlier_lines = suspects.selectExpr(
        "pos earlier", "line earlier_line", "place.doc source"
    )
    with_earlier = salted_join(
        materialize(pairs.distinct()), earlier_lines, ["earlier"]
    )
    line_pairs = with_earlier.join(suspects.hint("merge"), "pos")

    @arrow_udf("boolean")
    def is_near(left: pa.Array, right: pa.Array) -> pa.Array:
        text_pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [bound.holds(a.split(" "), b.split(" ")) for a, b in text_pairs], pa.bool_()
        )

    near_duplicates = line_pairs.where(is_near("earlier_line", "line"))
    return near_duplicates.selectExpr(
        "pos", "place", "size(split(line, ' ')) AS n_words", "source"
    )


def _get_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return ``place, line`` for distinct lines that share an anchor, with whitespace normalized."""
    anchors = distinct_lines.selectExpr("place", "explode(stretches) AS stretch")
    shared_anchors = anchors.groupBy("stretch").count().where("count > 1").drop("count")
    line_nos_by_doc, metrics = materialize_measured(
        lookup_join(anchors, shared_anchors, ["stretch"], "left_semi")
        .groupBy("place.doc")
        .agg(collect_set("place.line_no").alias("line_nos")),
        size="sum(size(line_nos))",
    )
    joined, attrs_col = join_doc_attributes(
        texts, line_nos_by_doc, metrics["size"] or 0
    )
    selected_lines = let(
        split("text", "\n"),
        lambda lines: transform(
            col(attrs_col)["line_nos"],
            lambda line_no: struct(
                line_no.alias("line_no"),
                concat_ws(" ", whitespace_words(lines[line_no])).alias("line"),
            ),
        ),
    )
    candidate_docs = joined.where(isnotnull(attrs_col)).select(
        doc_key(), "text", attrs_col
    )
    lines = candidate_docs.select("doc", inline(selected_lines)).distinct()
    return lines.selectExpr("struct(doc, line_no) AS place", "line")


def _explode_line_keys(
    lines: DataFrame,
    keys_of: Callable[[Sequence[bytes]], Iterable[tuple]],
    *extra_cols: str,
) -> DataFrame:
    """Return ``key, pos`` and ``extra_cols`` for each hash ``keys_of`` yields for a line's words."""
    names = ["key", "pos", *extra_cols]
    emit_keys = partial(_iter_key_batches, keys_of=keys_of, names=names)
    return lines.select("pos", "line").mapInArrow(
        emit_keys, ", ".join(f"{n} bigint" for n in names)
    )


def _iter_key_batches(
    batches: Iterator[pa.RecordBatch], keys_of: Callable, names: list[str]
) -> Iterator[pa.RecordBatch]:
    key_arrays, line_attrs, n_keys = [], [], 0

    def build_batch() -> pa.RecordBatch:
        counts = list(map(len, key_arrays))
        columns = [np.repeat(column, counts) for column in zip(*line_attrs)]
        return pa.record_batch(
            [np.concatenate(key_arrays).view(np.int64), *columns], names
        )

    for batch in batches:
        lines = batch["line"].cast(pa.binary()).to_pylist()
        for pos, line in zip(batch["pos"].to_pylist(), lines):
            for hashes, *extra_values in keys_of(line.split(b" ")):
                key_arrays.append(hashes)
                line_attrs.append((pos, *extra_values))
                n_keys += len(hashes)
                if n_keys >= _KEYS_PER_BATCH:
                    yield build_batch()
                    key_arrays, line_attrs, n_keys = [], [], 0
    if key_arrays:
        yield build_batch()
