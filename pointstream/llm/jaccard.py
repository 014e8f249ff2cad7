"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Shingles are ordered from rare to frequent. If two sets overlap in T shingles, their prefixes up to
the (T - m + 1)-th shingle from the end share at least m, for any m up to T (Wang, Li and Feng,
SIGMOD 2012). A larger m means a longer prefix to join but fewer pairs to verify, so each set
chooses its own m from its shingle frequencies, and a pair must reach the smaller of the two.

Documents with identical sets are deduplicated into one node. To find groups, each dense cluster of
near-duplicates is first linked to its most typical member (its leader), after which no pairs are
generated within a component. Dense clusters that do not link are joined on composite keys of
several tokens; see `crowds`. Candidates are filtered with bitmaps sized to their sets before any
tokens are compared.

A document's set holds its distinct shingles of ``width`` words, split on ASCII whitespace and with
A-Z lowercased. A shorter text is a single shingle. Null or blank text has no shingles and no links.
Two documents are linked if their Jaccard similarity is at least ``threshold``.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pointstream.arguments import require_at_least
from pointstream.llm import shingles
from pointstream.llm.crowds import ROWS_PER_SALT, generate_skewed_candidates
from pointstream.llm.documents import (
    doc_key,
    let,
    unique_column_name,
    join_doc_attributes,
)
from pointstream.llm.thresholds import as_fraction, ceil_product_sql
from pointstream.plans.checkpoints import (
    materialize,
    materialize_counted,
    materialize_measured,
    materialize_and_clean_shuffle,
)
from pointstream.plans.components import LINKS_PER_CHUNK, connected_components
from pointstream.plans.joins import lookup_join, salted_join

THRESHOLD = 0.75
SHINGLE_WORDS = 5
MAX_MATCHES = 16

# A token that appears in more than this many prefixes identifies a dense cluster.
CROWD_SIZE = 16
# Matches are counted pairwise only for tokens probed by at most this many sets.
MAX_PROBES = 64
# Cost of verifying one token of a candidate, relative to joining one prefix row.
_VERIFY_COST = 0.1
# Each token flips one of a set's 256 parity bits, so two sets differ in at least as many tokens as
# bits. This prunes pairs in a dense cluster that share rare tokens but too few of the others.
_PARITY_COLUMNS = ("parity0", "parity1", "parity2", "parity3")


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, component_size`` for every row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, including its own; it is
    null only if all of those ids are null. Duplicate rows each produce an output row and are linked
    like any other copies. Texts are compared in full regardless of length, the threshold is
    inclusive, and other columns are ignored. Empty input produces empty output.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row. Exact
    duplicates add no cost, but every link in a dense cluster of near-duplicates is then verified.
    """
    join = _SetJoin.of(docs, threshold, width)
    members = join.grouped_members()
    columns = [
        "doc.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "component_size",
    ]
    if count_links:
        members = lookup_join(members, join.link_counts(), ["node"], "left")
        columns.append("coalesce(n_links, 0) AS n_links")
    return members.selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest id in each group, unchanged, and all rows without words."""
    duplicates = (
        _SetJoin.of(docs, threshold, width)
        .grouped_members()
        .filter("component_size > 1")
    )
    doc_counts = duplicates.groupBy("doc", expr("doc = first AS stays")).count()
    keep_flags, metrics = materialize_measured(
        doc_counts.filter("count > 1 OR NOT stays"),
        size="count(*)",
        repeated="count_if(stays)",
    )
    joined_df, attributes_col = join_doc_attributes(
        docs, keep_flags.drop("count"), metrics["size"]
    )
    deduplicated_df = joined_df.filter(isnull(attributes_col))
    if metrics["repeated"]:
        dedup_key = unique_column_name(joined_df, "_doc")
        repeated_df = joined_df.filter(col(attributes_col)["stays"]).withColumn(
            dedup_key, doc_key()
        )
        deduplicated_df = deduplicated_df.union(
            repeated_df.dropDuplicates([dedup_key]).drop(dedup_key)
        )
    return deduplicated_df.drop(attributes_col)


def find_similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    The outputs are ``class_a, class_b, jaccard`` and ``doc_id, class_id``, where a class id is the
    smallest id among the documents with that set. A cluster of n near-duplicates can have n^2
    pairs, so prefer `near_duplicate_groups` unless the pairs themselves are needed.
    """
    join = _SetJoin.of(docs, threshold, width)
    classes = join.nodes.selectExpr("node", "doc.doc_id AS class_id")
    links = join.all_links()
    for endpoint in ("a", "b"):
        class_ids = classes.selectExpr(
            f"node AS {endpoint}", f"class_id AS id_{endpoint}"
        )
        links = salted_join(materialize(links), class_ids, [endpoint])
    is_ordered = "id_a <= id_b OR id_b IS NULL"
    pairs = links.selectExpr(
        f"if({is_ordered}, id_a, id_b) AS class_a",
        f"if({is_ordered}, id_b, id_a) AS class_b",
        "jaccard",
    )
    members = salted_join(join.members, classes, ["node"], "left")
    return pairs, members.selectExpr(
        "doc.doc_id", "coalesce(class_id, doc.doc_id) AS class_id"
    )


@dataclass(frozen=True)
class _SetJoin:
    """The materialized tables of one set similarity join.

    ``members``: ``doc, n_shingles, node`` per input row. ``nodes``: ``node, doc, n, n_copies`` per
    distinct set. ``sets``: ``node, n, tokens`` for sets with enough shared shingles to have a link.
    ``prefixes``: one row per prefix token of those sets.
    """

    threshold: Fraction
    members: DataFrame
    nodes: DataFrame
    sets: DataFrame
    n_sets: int
    prefixes: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, threshold: float, width: int) -> "_SetJoin":
        require_at_least(1, width=width)
        ratio = as_fraction("threshold", threshold)

        fingerprints = materialize(
            shingles.fingerprint_sets(docs.select(doc_key(), "text"), width)
        )
        members, nodes, metrics = _assign_set_ids(fingerprints, [])
        # With billions of sets, a few collide on the high half of their fingerprints.
        if ambiguous := metrics["ambiguous"]:
            members, nodes, metrics = _assign_set_ids(fingerprints, ambiguous)

        hot_shingles = shingles.collect_hot_shingles(fingerprints)
        n_shingles = metrics["n_shingles"] or 0
        tokens = shingles.find_shared_tokens(
            docs, width, n_shingles, hot_shingles, frozenset(ambiguous)
        )
        shared_sets = tokens.groupBy("node").agg(
            sort_array(collect_set("token")).alias("tokens")
        )
        sized_sets = shared_sets.join(nodes.select("node", "n").hint("merge"), "node")
        sets = materialize_and_clean_shuffle(
            sized_sets.filter(f"size(tokens) >= {ceil_product_sql('n', ratio)}")
        )
        prefixes, metrics = materialize_measured(
            _explode_prefixes(sets, ratio), n_sets="count_if(place = 0)"
        )
        return cls(ratio, members, nodes, sets, metrics["n_sets"], prefixes)

    def needed(self, size: str, other_size: str) -> str:
        """Return SQL for the minimum overlap at which sets of these sizes meet the threshold."""
        return ceil_product_sql(
            f"{size} + {other_size}", self.threshold / (1 + self.threshold)
        )

    def parities_fit(self) -> str:
        """Return a SQL predicate for whether a set and its ``probe`` pass the parity filter."""
        hamming_distance = " + ".join(
            f"bit_count({column} ^ probe.{column})" for column in _PARITY_COLUMNS
        )
        return f"{self.needed('n', 'probe.n')} <= (n_shared + probe.n_shared - ({hamming_distance})) DIV 2"

    def candidates(
        self, rows: DataFrame, probes: DataFrame, pair_condition: str
    ) -> DataFrame:
        """Return the candidate pairs ``a, b`` that pass the prefix, positional and parity filters.

        ``pair_condition`` is a SQL predicate on a row and its ``probe`` that selects which pairs
        to consider.
        """
        min_overlap = self.needed("n", "probe.n")
        required_matches = "least(matches, probe.matches)"
        remaining_tokens = "least(n_shared - place, probe.n_shared - probe.place) - 1"
        max_overlap = (
            f"least(n_shared, probe.n_shared, {remaining_tokens} + {required_matches})"
        )
        passes_filters = f"{min_overlap} <= {max_overlap} AND {self.parities_fit()}"
        detail_cols = [
            name for name in probes.columns if name not in ("token", "typicality")
        ]
        probe_structs = probes.select("token", struct(*detail_cols).alias("probe"))
        matched_df = salted_join(
            rows.select("token", *detail_cols),
            probe_structs,
            ["token"],
            condition=f"({pair_condition}) AND {passes_filters}",
            rows_per_salt=ROWS_PER_SALT,
        )
        # Normalize the pair order, since either node may be the probe for a given token.
        pair_key = ("least(node, probe.node) AS a", "greatest(node, probe.node) AS b")
        match_counts = matched_df.groupBy(
            *map(expr, (*pair_key, f"{required_matches} AS required"))
        ).count()
        return match_counts.filter("count >= required").select("a", "b")

    def screened(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that pass the bitmap filter. A bitmap is 1/20 of its set's size."""
        endpoints, n_endpoints = materialize_counted(
            candidates.selectExpr("a", "b", "explode(array(a, b)) AS node")
        )
        nodes = endpoints.select("node").distinct()
        candidate_sets = lookup_join(
            self.sets, nodes, ["node"], "left_semi", rows=min(n_endpoints, self.n_sets)
        )
        bitmaps = candidate_sets.select(
            "node",
            "n",
            F.size("tokens").alias("n_shared"),
            shingles.build_bitmap("tokens").alias("bits"),
        )
        bitmap_pair = expr("collect_list(bits) AS both")
        return (
            salted_join(endpoints, bitmaps, ["node"])
            .groupBy("a", "b")
            .agg(
                bitmap_pair,
                F.sum("n").alias("total"),
                F.sum("n_shared").alias("n_shared"),
            )
            .withColumn(
                "apart",
                shingles.bitmap_hamming_distance(col("both")[0], col("both")[1]),
            )
            .filter(f"(n_shared - apart) DIV 2 >= {self.needed('total', '0')}")
            .select("a", "b")
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return ``a, b, jaccard`` for candidates whose full sets meet the threshold."""
        endpoints = materialize(
            candidates.selectExpr("a", "b", "explode(array(a, b)) AS node")
        )
        set_pair = expr("collect_list(tokens) AS both")
        return (
            salted_join(endpoints, self.sets, ["node"])
            .groupBy("a", "b")
            .agg(set_pair, F.sum("n").alias("total"))
            .selectExpr(
                "a", "b", "total", "size(array_intersect(both[0], both[1])) AS overlap"
            )
            .filter(f"overlap >= {self.needed('total', '0')}")
            .selectExpr("a", "b", "overlap / (total - overlap) AS jaccard")
        )

    def all_links(self) -> DataFrame:
        rows = self.prefixes.withColumn("component", col("node"))
        return self.verified(self.screened(self._candidates_between_components(rows)))

    def link_counts(self) -> DataFrame:
        """Return ``node, n_links``, counting exact duplicates and all documents in linked sets."""
        both_directions = (
            "inline(array(struct(a AS own, b AS node), struct(b AS own, a AS node)))"
        )
        directed_links = materialize(self.all_links().selectExpr(both_directions))
        neighbours = salted_join(
            directed_links, self.nodes.select("node", "n_copies"), ["node"]
        )
        duplicate_counts = self.nodes.filter("n_copies > 1").selectExpr(
            "node", "n_copies - 1 AS n_links"
        )
        partial_counts = duplicate_counts.union(neighbours.select("own", "n_copies"))
        return partial_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    def grouped_members(self) -> DataFrame:
        """Return ``members`` with each group's smallest key, ``first``, and ``component_size``."""
        labelled_nodes = lookup_join(
            self.nodes, self._components(), ["node"], "left", rows=self.n_sets
        )
        grouped_nodes, n_grouped = materialize_counted(
            labelled_nodes.filter("component IS NOT NULL OR n_copies > 1").selectExpr(
                "node", "doc", "n_copies", "coalesce(component, node) AS component"
            )
        )
        component_stats = grouped_nodes.groupBy("component").agg(
            F.min("doc").alias("first"), F.sum("n_copies").alias("component_size")
        )
        node_groups = lookup_join(
            grouped_nodes.select("node", "component"),
            component_stats,
            ["component"],
            rows=n_grouped,
        )
        return lookup_join(
            self.members, node_groups, ["node"], "left", rows=n_grouped
        ).selectExpr(
            "doc",
            "n_shingles",
            "node",
            "coalesce(first, doc) AS first",
            "coalesce(component_size, 1) AS component_size",
        )

    def _components(self) -> DataFrame:
        """Return ``node, component`` for every set that has a link."""
        leaders, n_leaders = materialize_counted(self._crowd_leaders())
        links = self.sets.limit(0).selectExpr("node AS a", "node AS b")
        rows = self.prefixes.withColumn("component", col("node"))
        if n_leaders:
            probes = lookup_join(
                self.prefixes, leaders, ["node"], "left_semi", rows=n_leaders
            )
            candidates = self.candidates(self.prefixes, probes, "node != probe.node")
            links, labels = _materialize_and_label_edges(self.verified(candidates))
            rows = lookup_join(
                self.prefixes, labels, ["node"], "left", rows=self.n_sets
            )
            rows = rows.withColumn("component", coalesce("component", "node"))
        cross_component_links = self.verified(
            self.screened(self._candidates_between_components(rows))
        )
        return _materialize_and_label_edges(
            links.union(cross_component_links.select("a", "b"))
        )[1]

    def _crowd_leaders(self) -> DataFrame:
        """Return the sets that are the most typical member of their largest dense cluster.

        A cluster has at most one leader, so leader prefixes join to all others in linear time.
        """
        clusters, n_clusters = materialize_counted(
            self.prefixes.groupBy("token")
            .agg(count("*").alias("size"), expr("max_by(node, typicality) AS leader"))
            .filter(col("size") > CROWD_SIZE)
        )
        # Only a set that leads some cluster can lead its largest one, so skip all other sets.
        candidate_leaders = clusters.selectExpr("leader AS node").distinct()
        leader_tokens = lookup_join(
            self.prefixes.select("token", "node"),
            candidate_leaders,
            ["node"],
            "left_semi",
            rows=n_clusters,
        )
        return (
            lookup_join(leader_tokens, clusters, ["token"], rows=n_clusters)
            .groupBy("node")
            .agg(expr("max(size) = max(if(leader = node, size, 0)) AS leads"))
            .filter("leads")
            .select("node")
        )

    def _candidates_between_components(self, rows: DataFrame) -> DataFrame:
        """Return all candidate pairs whose nodes are currently in different components.

        For each token, only rows outside its largest component act as probes. A row positioned too
        late in its set to match even the smallest set with that token is pruned, which separates
        clusters that are similar but below the threshold. Sets with a hot token (one that still has
        many probes) are joined with each other on composite keys. The remaining sets have no hot
        token, so all of their matches are counted.
        """
        component_stats = rows.groupBy("token", "component").agg(
            count("*").alias("size"), F.min("n").alias("n")
        )
        cross_component_tokens = (
            component_stats.groupBy("token")
            .agg(
                expr("max_by(component, size) AS main"),
                F.min("n").alias("smallest"),
                count("*").alias("n_components"),
            )
            .filter("n_components > 1")
            .select("token", "main", "smallest")
        )
        positional_filter = f"{self.needed('n', 'smallest')} <= n_shared - greatest(place + 1 - matches, 0)"
        eligible_rows = materialize(
            salted_join(
                rows, cross_component_tokens, ["token"], condition=positional_filter
            )
            .withColumn("is_main", expr("component = main"))
            .drop("main", "smallest", "typicality")
        )
        probe_counts = eligible_rows.filter("NOT is_main").groupBy("token").count()
        hot_tokens, n_hot = materialize_counted(
            probe_counts.filter(f"count > {MAX_PROBES}").select("token")
        )
        unskewed_rows = (
            lookup_join(eligible_rows, hot_tokens, ["token"], "left_anti", rows=n_hot)
            if n_hot
            else eligible_rows
        )
        unskewed_candidates = self.candidates(
            unskewed_rows,
            unskewed_rows.filter("NOT is_main"),
            "is_main OR component < probe.component",
        )
        if not n_hot:
            return unskewed_candidates
        skewed_nodes = lookup_join(
            eligible_rows, hot_tokens, ["token"], "left_semi", rows=n_hot
        )
        skewed_nodes = skewed_nodes.select(
            "node", "component", "n_shared", *_PARITY_COLUMNS
        ).distinct()
        skewed_sets = materialize(
            lookup_join(self.sets, skewed_nodes, ["node"], rows=self.n_sets)
        )
        skewed_candidates = generate_skewed_candidates(
            skewed_sets, self.threshold, self.parities_fit()
        )
        return unskewed_candidates.union(skewed_candidates).distinct()


def _assign_set_ids(
    fingerprints: DataFrame, ambiguous: list[int]
) -> tuple[DataFrame, DataFrame, dict]:
    """Return the members, the nodes, and metrics with the shingle count and any colliding ids."""
    set_id = when(col("high").isin(ambiguous), col("low")).otherwise(col("high"))
    members = fingerprints.withColumn("node", when(col("n_shingles") > 0, set_id))
    agg_exprs = (
        "min(doc) doc",
        "max(n_shingles) n",
        "count(*) n_copies",
        "min(low) < max(low) clash",
    )
    nodes, metrics = materialize_measured(
        members.filter("node IS NOT NULL").groupBy("node").agg(*map(expr, agg_exprs)),
        n_shingles="sum(n * n_copies)",
        ambiguous="collect_set(if(clash, node, NULL))",
    )
    return members.select("doc", "n_shingles", "node"), nodes.drop("clash"), metrics


def _explode_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each prefix into ``place, token`` rows with the set statistics the join needs."""
    tokens = col("tokens")
    min_overlap, same_size_overlap = (
        expr(ceil_product_sql("n", factor)).cast("int")
        for factor in (threshold, 2 * threshold / (1 + threshold))
    )
    frequency_class_sum = aggregate(
        tokens, lit(0.0), lambda acc, token: acc + shingles.frequency_class(token)
    )
    required_matches = _choose_required_matches(tokens, same_size_overlap, min_overlap)
    with_matches_df = sets.select(
        "*", explode(array(required_matches)).alias("matches")
    )
    return with_matches_df.select(
        "node",
        "n",
        F.size(tokens).alias("n_shared"),
        "matches",
        (frequency_class_sum / col("n")).alias("typicality"),
        *[
            _parity(tokens, word_index).alias(name)
            for word_index, name in enumerate(_PARITY_COLUMNS)
        ],
        F.slice(tokens, 1, F.size(tokens) - min_overlap + col("matches")).alias(
            "prefix"
        ),
    ).selectExpr("* EXCEPT (prefix)", "posexplode_outer(prefix) AS (place, token)")


def _parity(tokens: Column, word_index: int) -> Column:
    def flip_bit(bits: Column, token: Column) -> Column:
        mask = call_function(
            "shiftleft", lit(1).cast("bigint"), (token % 64).cast("int")
        )
        is_in_word = shiftright(token, 6) % len(_PARITY_COLUMNS) == word_index
        return when(is_in_word, bits.bitwiseXOR(mask)).otherwise(bits)

    return aggregate(tokens, lit(0).cast("bigint"), flip_bit)


def _choose_required_matches(
    tokens: Column, same_size_overlap: Column, min_overlap: Column
) -> Column:
    """Return the number of required prefix matches that minimizes the estimated cost.

    For each token that a set of the same size can match, the join produces one row per other set
    with that token. If m matches are required, at most one in m of those rows can become a
    candidate, which must then be verified. As a result, a prefix extends through rare tokens and
    stops before the frequent tokens of a dense cluster.
    """
    slack = F.size(tokens) - same_size_overlap
    base_length = greatest(slack, lit(0))

    def estimate_join_rows(prefix: Column) -> Column:
        return aggregate(
            prefix,
            lit(0.0),
            lambda acc, token: acc + shingles.approx_frequency(token) - 1,
        )

    def estimate_cost(base: Column, n_matches: Column) -> Column:
        extra_tokens = F.slice(
            base["further"], 1, greatest(slack + n_matches - base_length, lit(0))
        )
        join_rows = base["rows"] + estimate_join_rows(extra_tokens)
        cost = join_rows * (1 + _VERIFY_COST * F.size(tokens) / n_matches)
        return struct(cost.alias("cost"), n_matches.alias("matches"))

    match_options = sequence(lit(1), least(lit(MAX_MATCHES), min_overlap))
    return let(
        struct(
            estimate_join_rows(F.slice(tokens, 1, base_length)).alias("rows"),
            F.slice(tokens, base_length + 1, MAX_MATCHES).alias("further"),
        ),
        lambda base: array_min(
            transform(match_options, lambda m: estimate_cost(base, m))
        )["matches"],
    )


def _materialize_and_label_edges(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized links ``a, b`` and ``node, component`` for their endpoints."""
    materialized_links, n_links = materialize_counted(links.select("a", "b"))
    chunk_id = pmod(xxhash64("a", "b"), lit(n_links // LINKS_PER_CHUNK + 1))
    return materialized_links, materialize(
        connected_components(materialized_links.withColumn("zone", chunk_id))
    )
