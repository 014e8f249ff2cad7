"""Predefined corpus jobs. Each applies one operator to a full table in ``sf_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    sort_array,
    transform,
)

from pointstream.llm.decontamination import flag_contamination
from pointstream.llm.jaccard import near_duplicate_groups
from pointstream.llm.license_rules import RULES, Rule
from pointstream.llm.licenses import scan_licenses
from pointstream.llm.line_dedup import remove_duplicate_lines
from pointstream.llm.packing import pack_documents
from pointstream.llm.quality import clean_documents
from pointstream.llm.sanitisation import sanitise
from pointstream.llm.tables import read_table
from pointstream.llm.tokens import Tokenizer
from pointstream.llm.toxicity import fit_toxicity_model, score_toxicity
from pointstream.llm.url_model import fit_url_model
from pointstream.llm.urls import UrlRule, filter_urls, seed_labels

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"

# Phrases reported at every occurrence, regardless of how the license signatures match them.
BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
BASE_LICENSE_PRIORITY = 20

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

BASE_PII_TYPES = ("email", "ip", "card", "phone")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences of 512 to 8,192 tokens."""
    n_tokens = Tokenizer.load(TOKENIZER_FILE).count("text")
    return pack_documents(read_table(spark, sf_dir, "documents"), n_tokens)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, allowing one word edit per twenty words."""
    deduplicated = remove_duplicate_lines(read_table(spark, sf_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_exact", "n_near", "text")


def license_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of the base phrases."""
    pinned_rules = [
        Rule(label, BASE_LICENSE_PRIORITY, phrase, phrase, pinned=True)
        for phrase, label in BASE_LICENSE_PHRASES.items()
    ]
    scanned = scan_licenses(
        read_table(spark, sf_dir, "documents"), [*RULES, *pinned_rules]
    )
    base_matches = F.filter("detections", lambda detection: detection["pinned"])
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        "score",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decide whether to keep each page, by URL rule or character models fit on the full crawl."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    classified = filter_urls(
        pages, URL_RULES, fit_url_model(seed_labels(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "risk"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and ``kept`` flag."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    digest = sha2("clean_text", 256).alias("clean_sha256")
    return clean_documents(docs).select("*", digest).drop("text", "clean_text")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans of PII in each document, and of the terms that could reveal it."""
    sanitised = sanitise(read_table(spark, sf_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return sanitised.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_TYPES
        ],
        sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark items and how many items it contains."""
    flagged = flag_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
        size("contained").cast("bigint").alias("n_contained"),
        array_max("contained.containment").alias("max_containment"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents at a Jaccard similarity threshold of 0.75."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return toxicity scores and offending sentences, holding out a third of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        col("flagged").cast("int").alias("predicted"),
        "n_sentences",
        expr(
            "array_join(transform(offending, s -> concat(s.start, ':', s.end)), ',') offending"
        ),
    )
