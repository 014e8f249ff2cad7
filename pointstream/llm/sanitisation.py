"""Redact protected entities and the terms from which they could be inferred using the corpus.

An entity c has information content IC(c) = -log p(c). A term t reveals the pointwise mutual
information PMI(c; t) = log p(c | t) / p(c), and discloses c if that is a large enough fraction of
IC(c) (Sánchez and Batet, JASIST 2016). Probabilities are fractions of all documents, and t and c
co-occur if they appear within a window of words. Every occurrence of a disclosing term is replaced
by a generalisation, or redacted if the generalisation also discloses an entity.

Any rare word next to an entity would appear to predict it, so p(c | t) is estimated by a lower
confidence bound that grows with the number of unrelated texts in which the two co-occur.
"""

import hashlib
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Set
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log2,
    sqrt,
    struct,
    try_divide,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pointstream.arguments import require_at_least
from pointstream.llm.arrays import (
    BYTE_NORMALIZATION_TABLE,
    iter_strings,
    iter_text_slices,
)
from pointstream.llm.documents import doc_key, let, join_doc_attributes, expand_struct
from pointstream.llm.personal_data import Span, canonicalize_value, find_personal_data
from pointstream.plans.checkpoints import (
    materialize,
    materialize_counted,
    materialize_measured,
    scratch_table,
)
from pointstream.plans.joins import can_broadcast, lookup_join, salted_join

REDACTION_PLACEHOLDER = "[REDACTED]"

# A task flushes its partial counts once it has this many distinct terms.
_TERMS_PER_FLUSH = 500_000
_TERM_PATTERN = re.compile(r"\S+")
_MENTIONS_SCHEMA = (
    "family bigint, mentions array<struct<entity: string, context: array<string>>>"
)
_REDACTION_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, replacement: string>>,"
    " text string"
)


@dataclass(frozen=True)
class RedactionPolicy:
    """The entities to protect and the thresholds for disclosure.

    Protected entities are the matches of `find_personal_data` and the phrases in ``protected``. A
    term discloses an entity if it reveals at least ``max_disclosure`` of its information content
    and leaves at most ``min_hidden_bits`` unknown. Every pair within ``window`` words is scored.

    A pair's support s counts its distinct contexts, with each near-duplicate cluster (``family``)
    counting roughly once. If e other documents contain the term, p(c | t) is estimated by the
    Poisson bound (sqrt(s) - z / 2)^2 / (s + e), where z = ``standard_errors``. With the defaults,
    one text is never enough, two are if at most 3 others contain the term, and three if at most 10.

    ``broader`` maps a lower-case term to a more general one; any other term generalises to its
    first ``stem`` characters.
    """

    protected: tuple[str, ...] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    max_disclosure: float = 0.5
    min_hidden_bits: float = 4.0
    standard_errors: float = 1.645
    window: int = 25
    stem: int = 3

    def __post_init__(self):
        require_at_least(1, window=self.window, stem=self.stem)
        require_at_least(
            0, min_hidden_bits=self.min_hidden_bits, z=self.standard_errors
        )
        if not 0 < self.max_disclosure <= 1:
            raise ValueError(
                f"max_disclosure must be in (0, 1], got {self.max_disclosure}"
            )

    def generalised(self, term: str) -> str:
        """Return a term's generalisation. It never equals a term, so both can share a counter."""
        return (
            f"[{self.broader[term]}]"
            if term in self.broader
            else f"{term[: self.stem]}*"
        )

    def with_generalisations(self, terms: list[str]) -> set[str]:
        distinct_terms = set(terms)
        return distinct_terms.union(map(self.generalised, distinct_terms))

    def entities(self, text: str) -> list[Span]:
        spans = find_personal_data(text)
        phrases = sorted(
            filter(None, (_normalize_text(name).split() for name in self.protected)),
            key=len,
        )
        if phrases:
            phrase_pattern = "|".join(
                r"\s+".join(map(re.escape, words)) for words in reversed(phrases)
            )
            matches = re.finditer(
                rf"(?<!\S)(?:{phrase_pattern})(?!\S)", _normalize_text(text)
            )
            spans += [Span("name", *match.span()) for match in matches]
        return spans


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Add columns with the ``spans`` to redact and the ``sanitised`` text.

    A span has ``kind, start, end, replacement``, with offsets in code points. Entities come first,
    ordered by kind and position, and are replaced by tags such as ``[EMAIL]``. Every term that
    discloses any entity follows as a span of kind ``term``, even in documents without that entity.
    Overlapping spans are merged and use the replacement of the earliest one.

    Null and empty texts have no spans and are unchanged. Duplicate rows get the same result and do
    not increase a pair's support. The disclosure threshold is inclusive. Texts are never truncated,
    and empty input gives empty output.
    """
    risky_terms, n_risky_terms = materialize_counted(
        find_disclosing_terms(docs, policy).select("term").distinct()
    )
    # Ship a small term set in the UDF closure. Join a larger one to the matching documents.
    if can_broadcast(n_risky_terms):
        collected_terms = frozenset(risky_terms.toArrow()["term"].to_pylist())
        joined = docs
        temp_cols = ()
        doc_terms_col = lit(None).cast("array<string>")
    else:
        joined, attrs_col = _join_risky_terms(docs, risky_terms, policy)
        collected_terms, temp_cols, doc_terms_col = (
            frozenset(),
            (attrs_col,),
            col(attrs_col)["terms"],
        )
    schema = StructType.fromDDL(_REDACTION_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def redact(texts: pa.Array, terms: pa.Array) -> pa.Array:
        rows = zip(iter_strings(texts), terms.to_pylist())
        redactions = [
            _redact_text(text, set(doc_terms) if doc_terms else collected_terms, policy)
            for text, doc_terms in rows
        ]
        return pa.array(redactions, arrow_type)

    result = let(
        redact("text", doc_terms_col),
        lambda redaction: struct(
            redaction["spans"].alias("spans"),
            coalesce(redaction["text"], "text").alias("sanitised"),
        ),
    )
    return expand_struct(joined, result, *temp_cols)


def find_disclosing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return ``entity, term, support, pmi, disclosure`` for the pairs `sanitise` uses, for review.

    Entities are hashed so that the result does not expose the protected values.
    """
    texts = docs.select("text")
    with scratch_table(_extract_mentions(texts, policy), "mentions") as mentions:
        return materialize(_compute_disclosures(texts, mentions, policy))


def _join_risky_terms(
    docs: DataFrame, risky_terms: DataFrame, policy: RedactionPolicy
) -> tuple[DataFrame, str]:
    """Attach the ``risky_terms`` that each document contains, using `join_doc_attributes`."""

    @arrow_udf("array<string>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        terms = [
            list(policy.with_generalisations(_normalize_text(text).split()))
            for text in iter_strings(texts)
        ]
        return pa.array(terms, pa.list_(pa.string()))

    doc_terms = docs.select(doc_key(), extract_terms("text").alias("terms"))
    risky_terms_by_doc, metrics = materialize_measured(
        salted_join(
            doc_terms.selectExpr("doc", "explode(terms) term"),
            risky_terms,
            ["term"],
            "left_semi",
        )
        .groupBy("doc")
        .agg(collect_set("term").alias("terms")),
        size="sum(size(terms))",
    )
    return join_doc_attributes(docs, risky_terms_by_doc, metrics["size"] or 0)


def _compute_disclosures(
    texts: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    # Duplicate texts mention an entity in the same context, so they collapse to one row here.
    contexts = (
        mentions.select("family", inline("mentions"))
        .groupBy("entity", "context", "family")
        .count()
        .groupBy("entity", "context")
        .agg(
            F.sum("count").alias("n"),
            expr("max_by(family, struct(count, family)) AS family"),
        )
    )
    family_counts = contexts.groupBy("entity", "family").agg(F.sum("n").alias("n"))
    # Support cannot exceed the number of families, so most entities can be pruned as undisclosable.
    candidate_entities = (
        family_counts.groupBy("entity")
        .agg(F.sum("n").alias("n_entity"), count("*").alias("support"))
        .where(_hidden_bits(lit(0), policy) <= policy.min_hidden_bits)
        .drop("support")
    )
    pairs = materialize(
        lookup_join(contexts, candidate_entities, ["entity"])
        .withColumn("term", explode("context"))
        .groupBy("entity", "n_entity", "term", "family")
        .agg(F.sum("n").alias("n"), count("*").alias("size"))
        .groupBy("entity", "n_entity", "term")
        .agg(
            F.sum("n").alias("n"),
            expr("pow(sum(size), 2) / sum(pow(size, 2)) AS support"),
        )
    )
    partial_counts = texts.mapInArrow(
        lambda batches: _count_terms(batches, policy), "term string, n bigint"
    )
    # Counts are pre-aggregated within each task, so the join key is not skewed.
    candidate_terms, n_candidate_terms = materialize_counted(
        pairs.select("term").distinct()
    )
    doc_frequencies = (
        partial_counts.join(
            candidate_terms.hint(
                "broadcast" if can_broadcast(n_candidate_terms) else "merge"
            ),
            "term",
            "left_semi",
        )
        .groupBy("term")
        .agg(F.sum("n").alias("n_term"))
    )
    information_content = log2(lit(texts.count()) / col("n_entity"))
    hidden_bits = _hidden_bits(greatest(col("n_term") - col("n"), lit(0)), policy)
    pmi = information_content - hidden_bits
    return (
        lookup_join(pairs, doc_frequencies, ["term"])
        .where(hidden_bits <= policy.min_hidden_bits)
        .select(
            "entity",
            "term",
            "support",
            pmi.alias("pmi"),
            try_divide(pmi, information_content).alias("disclosure"),
        )
        .where(col("disclosure") >= policy.max_disclosure)
    )


def _hidden_bits(n_other_docs: Column, policy: RedactionPolicy) -> Column:
    """Return -log p(c | t) using the lower bound on ``support``, or null if the bound is 0."""
    support_lower_bound = (
        greatest(sqrt("support") - policy.standard_errors / 2, lit(0)) ** 2
    )
    return F.round(-log2(support_lower_bound / (col("support") + n_other_docs)), 12)


def _extract_mentions(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return ``family, mentions`` for each document that contains an entity."""
    arrow_type = to_arrow_type(StructType.fromDDL(_MENTIONS_SCHEMA))

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                rows = [
                    _extract_doc_mentions(text, policy)
                    for text in iter_strings(batch["text"][text_slice])
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, arrow_type).drop_null()
                )

    return texts.mapInArrow(extract_from_batches, _MENTIONS_SCHEMA)


def _extract_doc_mentions(text: str, policy: RedactionPolicy) -> tuple | None:
    spans = policy.entities(text)
    if not spans:
        return None
    offsets, terms = _extract_non_entity_terms(spans, text)
    contexts: dict[str, list[str]] = {}
    for kind, start, end in spans:
        value = (
            " ".join(_normalize_text(text[start:end]).split())
            if kind == "name"
            else text[start:end]
        )
        entity = hashlib.sha256(
            f"{kind}:{canonicalize_value(kind, value)}".encode()
        ).hexdigest()[:32]
        term_index = bisect_left(offsets, start)
        contexts.setdefault(entity, []).extend(
            terms[max(term_index - policy.window, 0) : term_index + policy.window]
        )
    mentions = [
        (entity, sorted(policy.with_generalisations(context)))
        for entity, context in contexts.items()
    ]
    # Near-duplicates usually share the MinHash of their word trigrams; unrelated texts do not.
    trigrams = (" ".join(terms[i : i + 3]) for i in range(max(len(terms) - 2, 1)))
    return min(zlib.crc32(trigram.encode()) for trigram in trigrams), mentions


def _count_terms(
    batches: Iterator[pa.RecordBatch], policy: RedactionPolicy
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies of the terms and generalisations in a partition."""
    counts: Counter[str] = Counter()

    def flush_counts() -> pa.RecordBatch:
        columns = [
            pa.array(list(counts), pa.string()),
            pa.array(counts.values(), pa.int64()),
        ]
        counts.clear()
        return pa.record_batch(columns, ["term", "n"])

    for batch in batches:
        for text in iter_strings(batch["text"]):
            counts.update(policy.with_generalisations(_normalize_text(text).split()))
            if len(counts) >= _TERMS_PER_FLUSH:
                yield flush_counts()
    yield flush_counts()


def _redact_text(
    text: str, risky_terms: Set[str], policy: RedactionPolicy
) -> tuple[list[tuple], str | None]:
    """Return the spans with their replacements, and the redacted text (None if no spans)."""
    entities = policy.entities(text)
    spans = [(*span, f"[{span.kind.upper()}]") for span in entities]
    has_risky_terms = risky_terms and not risky_terms.isdisjoint(
        _mask_entities(entities, text).split()
    )
    for start, term in (
        zip(*_extract_non_entity_terms(entities, text)) if has_risky_terms else ()
    ):
        if term in risky_terms:
            generalisation = policy.generalised(term)
            is_safe = generalisation not in risky_terms and generalisation != f"{term}*"
            spans.append(
                (
                    "term",
                    start,
                    start + len(term),
                    generalisation if is_safe else REDACTION_PLACEHOLDER,
                )
            )
    segments, cursor = [], 0
    for _, start, end, replacement in sorted(
        spans, key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            segments += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return spans, "".join([*segments, text[cursor:]]) if spans else None


def _extract_non_entity_terms(
    entities: list[Span], text: str
) -> tuple[list[int], list[str]]:
    """Return the start offsets and values of the terms that are not part of an entity."""
    masked_text = _mask_entities(entities, text)
    return [
        match.start() for match in _TERM_PATTERN.finditer(masked_text)
    ], masked_text.split()


def _mask_entities(entities: list[Span], text: str) -> str:
    """Return the normalised text with its entities replaced by spaces."""
    segments, cursor = [], 0
    for _, start, end in sorted(entities, key=lambda span: span.start):
        segments += [text[cursor:start], " " * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return _normalize_text("".join([*segments, text[cursor:]]))


def _normalize_text(text: str) -> str:
    """Lower-case A-Z and replace ASCII punctuation with spaces, preserving character offsets."""
    return text.encode().translate(BYTE_NORMALIZATION_TABLE).decode()
