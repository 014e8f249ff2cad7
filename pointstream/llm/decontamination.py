"""Find the passages of benchmark items in documents, by a prefix-filtered set join.

An item is cut into windows, and a window is a set of shingles. A text can contain a window only
if it has all of these, so with the shingles ordered by their rarity in the corpus, the necessary
prefix is the rarest one alone. Only that shingle is joined. Its offset in the window says where
the window would have to begin, which must leave room for it on both sides, and the words at the
places that remain are compared exactly.

A whole item is such a set too. A copy with edits keeps only most of it, so its prefix is longer and
its containment is measured over windows as long as the item; see `containment`. All of it is
DataFrame operations, and one scan of the texts serves to count the shingles and for both joins.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pointstream.arguments import require_at_least
from pointstream.llm.containment import find_contained_items
from pointstream.llm.documents import (
    alphanumeric_words,
    doc_key,
    let,
    normalized_words,
    join_doc_attributes,
    expand_struct,
    count_covered_words,
    slice_words,
)
from pointstream.llm.thresholds import as_fraction
from pointstream.plans.checkpoints import (
    materialize,
    materialize_counted,
    materialize_measured,
)
from pointstream.plans.joins import can_broadcast, lookup_join

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
MIN_HIT_PERCENT = 5
MIN_CONTAINMENT = 0.75

_ARRAY_COLUMNS = ("hits", "item_ids", "contained")
# A window shorter than a shingle is one shingle.
_SHINGLE_WIDTH_SQL = f"least(length, {SHINGLE_WORDS})"
# The 64-bit words of the Bloom filter: 16 MB, which passes one in fifty at ten million shingles.
_BLOOM_FILTER_BLOCKS = 2**21


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Add to each document what it shares with the ``item_id, text`` rows of a benchmark.

    A window is ``window_words`` consecutive words of an item, or all the words of a shorter one.
    ASCII case and punctuation do not count. Added are ``n_words``; ``hits``, the ``start, end``
    words of every occurrence of a window; ``n_hit``, the words inside any; ``item_ids``, sorted
    and distinct; and ``contaminated``, if there are hits and they make up at least
    ``min_hit_percent`` of the words.

    ``contained`` lists the items of whose distinct shingles at least ``min_containment`` stand in
    one stretch as long as the item, with or without hits. It has the ``item_id``, and the ``start``
    and ``containment`` of the best stretch; among equally good ones that is the first.

    Null and empty texts have no words, so they hit nothing, and neither does an empty benchmark.
    Repeated items count once, an item without an id hits but is not listed, and repeated
    documents each get the same result. Texts of any length are searched whole.
    """
    threshold = as_fraction("min_containment", min_containment)
    search = _Search.of(docs, benchmark, window_words)
    findings, sizes = materialize_measured(
        search.hits().join(search.contained(threshold).hint("merge"), "doc", "full"),
        **{name: f"coalesce(sum(array_size({name})), 0)" for name in _ARRAY_COLUMNS},
    )
    # The words are counted first, so that the join need not move texts which nobody selects.
    counted = expand_struct(docs, struct(_count_words().alias("n_words")))
    joined, facts = join_doc_attributes(counted, findings, sum(sizes.values()))
    found = col(facts)
    result = struct(
        *[coalesce(found[name], array()).alias(name) for name in _ARRAY_COLUMNS],
        coalesce(found["n_hit"], lit(0)).alias("n_hit"),
        _is_contaminated(found, col("n_words"), min_hit_percent).alias("contaminated"),
    )
    return expand_struct(joined, result, facts)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """The rows that `flag_contamination` does not find contaminated, unchanged."""
    hits = _Search.of(docs, benchmark, window_words).hits()
    joined, facts = join_doc_attributes(
        docs, *materialize_counted(hits.select("doc", "n_hit"))
    )
    return joined.filter(
        ~_is_contaminated(col(facts), _count_words(), min_hit_percent)
    ).drop(facts)


def _count_words() -> Column:
    return F.size(alphanumeric_words(col("text"))).cast("bigint")


def _is_contaminated(found: Column, n_words: Column, min_hit_percent: int) -> Column:
    is_enough = 100 * found["n_hit"] >= min_hit_percent * n_words
    return when(found.isNotNull(), is_enough).otherwise(False)


@dataclass(frozen=True)
class _Search:
    """A benchmark's ``windows``, and the ``postings`` of their shingles in the documents."""

    benchmark: DataFrame
    window_words: int
    windows: DataFrame
    n_windows: int
    postings: DataFrame
    n_shingles: int

    @classmethod
    def of(cls, docs: DataFrame, benchmark: DataFrame, window_words: int) -> "_Search":
        require_at_least(1, window_words=window_words)
        windows, seen = materialize_measured(
            _windows(benchmark, window_words),
            rows="count(*)",
            widths=f"collect_set({_SHINGLE_WIDTH_SQL})",
        )
        vocabulary, n_shingles = materialize_counted(
            _window_shingles(windows)
            .groupBy("shingle")
            .agg(count("*").alias("in_benchmark"))
        )
        postings = materialize(
            _build_postings(docs, vocabulary, n_shingles, seen["widths"] or [1])
        )
        return cls(benchmark, window_words, windows, seen["rows"], postings, n_shingles)

    def hits(self) -> DataFrame:
        """``doc, hits, item_ids, n_hit`` of the documents in which a window occurs."""
        postings, size = self.postings, self.n_windows
        prefixes = _select_rarest_shingles(
            _window_shingles(self.windows), postings, self.n_shingles
        )
        fits = "length <= n_words AND position BETWEEN offset AND n_words - length + offset"
        candidates = lookup_join(
            postings, prefixes, ["shingle"], condition=fits, rows=size
        )
        places = candidates.selectExpr("doc", "position - offset AS start", "length")
        passages = materialize(_reconstruct_passages(places, postings))

        # Windows that the same items have, such as those of a shared prompt, are in one circle. A
        # document's circles are made distinct before they are expanded to their items.
        fingerprint = "struct(bit_xor(xxhash64(item_id)) AS a, bit_xor(xxhash64(1, item_id)) AS b)"
        window = ["passage", "length"]
        circles = materialize(
            self.windows.groupBy(*window).agg(expr(f"{fingerprint} AS circle"))
        )
        members = lookup_join(self.windows, circles, window, rows=size).select(
            "circle", "item_id"
        )
        by_document = materialize(
            lookup_join(passages, circles, window, rows=size)
            .groupBy("doc")
            .agg(
                expr(
                    "sort_array(collect_set(struct(start, start + length AS end))) AS hits"
                ),
                collect_set("circle").alias("circles"),
            )
        )
        met = by_document.selectExpr("doc", "explode(circles) AS circle")
        items = _listed_items(
            lookup_join(met, members.distinct(), ["circle"], rows=size)
        )
        listed = by_document.drop("circles").join(items.hint("merge"), "doc", "left")
        return listed.withColumn(
            "n_hit", count_covered_words(col("hits")).cast("bigint")
        )

    def contained(self, threshold: Fraction) -> DataFrame:
        """``doc, contained`` of the documents that hold enough of a whole item in one place."""
        shingles = _text_ngrams(min(self.window_words, SHINGLE_WORDS)).alias("shingles")
        items = (
            self.benchmark.select(
                expr("struct(item_id, xxhash64(text)) AS item"), shingles
            )
            .selectExpr("item", "size(shingles) AS span", "shingles")
            .selectExpr("item", "span", "explode(array_distinct(shingles)) AS shingle")
        )
        postings = self.postings.selectExpr("doc", "position", "words AS shingle")
        listed = "sort_array(collect_set(struct(item.item_id, start, containment))) AS contained"
        found = find_contained_items(items.distinct(), postings, threshold)
        return found.groupBy("doc").agg(expr(listed))


def _listed_items(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("doc").agg(
        expr("sort_array(collect_set(item_id)) AS item_ids")
    )


def _map_ngrams(words: Column, width: int, make: Callable[..., Column]) -> Column:
    """``make`` of every ``width`` consecutive words, or of all the words if there are fewer."""
    starts = sequence(lit(0), greatest(F.size(words) - width, lit(0)))
    return transform(starts, lambda start: make(*slice_words(words, start, width)))


def _text_ngrams(width: int) -> Column:
    """The `_runs` of ``text``, each with its words singly spaced."""
    spelled = partial(_map_ngrams, width=width, make=partial(concat_ws, " "))
    return let(normalized_words(col("text")), spelled)


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """The distinct ``item_id, passage, length`` of all windows."""
    passage = explode(_text_ngrams(window_words)).alias("passage")
    windows = benchmark.select("item_id", passage).filter("passage != ''").distinct()
    return windows.withColumn("length", F.size(split("passage", " ")))


def _window_shingles(windows: DataFrame) -> DataFrame:
    """``passage, length, offset, shingle``. The hash skips the nulls beyond a short window."""
    hashes = let(
        split("passage", " "), partial(_map_ngrams, width=SHINGLE_WORDS, make=xxhash64)
    )
    distinct = windows.select("passage", "length").distinct()
    return distinct.select("*", posexplode(hashes).alias("offset", "shingle"))


def _build_postings(
    docs: DataFrame, vocabulary: DataFrame, size: int, widths: list[int]
) -> DataFrame:
    """``doc, n_words, position, width, words`` wherever a shingle of the vocabulary stands."""
    # The one-row generator keeps the key and the words from being worked out again per shingle.
    row = struct(doc_key(), normalized_words(col("text")).alias("words"))
    n_words = F.size("words").alias("n_words")
    steps = range(max(widths))
    zipped = arrays_zip(
        *[F.slice("words", step + 1, n_words).alias(f"w{step}") for step in steps]
    )
    runs = docs.select(inline(array(row))).select("doc", "words", n_words)
    runs = runs.select("doc", "n_words", posexplode(zipped).alias("position", "run"))

    runs = runs.withColumn(
        "width", explode(lit(widths)) if widths[1:] else lit(widths[0])
    )
    words = [when(step < col("width"), col(f"run.w{step}")) for step in steps]
    hashed = runs.withColumn("shingle", xxhash64(*words))
    if not can_broadcast(size):
        hashed = _apply_bloom_filter(hashed, vocabulary)
    found = lookup_join(hashed, vocabulary, ["shingle"], rows=size)
    return found.withColumn("words", concat_ws(" ", *words)).drop("run")


def _apply_bloom_filter(hashed: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Spare the join most shingles, by a Bloom filter of a vocabulary too large to broadcast."""
    block = f"pmod(shingle, {_BLOOM_FILTER_BLOCKS})"
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {at}) & 63))" for at in (40, 46, 52)
    )
    blocks = vocabulary.groupBy(expr(f"{block} AS block")).agg(
        expr(f"bit_or({bits}) AS bits")
    )
    passes = expr(f"block = {block} AND (~bits & ({bits})) = 0")
    return hashed.join(broadcast(blocks), passes, "left_semi")


def _select_rarest_shingles(
    members: DataFrame, postings: DataFrame, n_shingles: int
) -> DataFrame:
    """``shingle, offset, length``: the prefix of each window that can occur at all."""
    rarity = postings.groupBy("shingle", "in_benchmark").agg(
        count("*").alias("in_corpus")
    )
    # A shingle that no document has sorts first, and so rules its windows out.
    return (
        lookup_join(members, rarity, ["shingle"], "left", rows=n_shingles)
        .groupBy("passage", "length")
        .agg(expr("min(struct(in_corpus, in_benchmark, shingle, offset)) AS rarest"))
        .filter("rarest.in_corpus IS NOT NULL")
        .select("rarest.shingle", "rarest.offset", "length")
        .distinct()
    )


def _reconstruct_passages(places: DataFrame, postings: DataFrame) -> DataFrame:
    """Add the ``passage`` at each candidate place, without going back to the texts.

    Where a window stands, its shingles are all among the postings, and a few that tile it spell it
    out. Elsewhere the passage comes out different or too short.
    """
    tiles = (
        places.selectExpr(
            "*", f"explode(sequence(0, length - 1, {SHINGLE_WORDS})) AS done"
        )
        .selectExpr(
            "*",
            f"{_SHINGLE_WIDTH_SQL} AS width",
            f"least(length - done, {SHINGLE_WORDS}) AS new",
        )
        .selectExpr("*", "start + done + new - width AS position")
    )
    pieces = "sort_array(collect_set(struct(done, substring_index(words, ' ', -new) AS piece)))"
    spelled = postings.select("doc", "position", "width", "words").distinct()
    return (
        tiles.distinct()
        .join(spelled.hint("merge"), ["doc", "position", "width"])
        .groupBy("doc", "start", "length")
        .agg(expr(f"array_join({pieces}.piece, ' ') AS passage"))
    )
