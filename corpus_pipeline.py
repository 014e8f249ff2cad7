"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema with ``n_chars`` recomputed. Extra columns are ignored,
empty input produces empty output, and a null id, language or source is passed through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, size

from pointstream.llm.decontamination import drop_contaminated
from pointstream.llm.documents import whitespace_words
from pointstream.llm.jaccard import THRESHOLD, drop_near_duplicates
from pointstream.llm.line_dedup import find_duplicate_lines
from pointstream.llm.packing import pack_documents
from pointstream.llm.quality import QualityRules, filter_clean_documents
from pointstream.llm.queries import TOKENIZER_FILE
from pointstream.llm.remnants import drop_contained_documents
from pointstream.llm.tables import read_table
from pointstream.llm.tokens import Tokenizer
from pointstream.plans.checkpoints import temporary_checkpoints, new_work_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop null, short, repetitive or mostly low-quality documents."""
    return _to_documents_schema(filter_clean_documents(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents that consisted mostly of them.

    The remainder of a near-duplicate would no longer match its original in the next stage. A
    document that loses lines is therefore dropped here if three quarters of it is removed or
    contained in the source document of those lines, or if it becomes too short for the quality
    rules. Texts with no lines are kept, as are duplicate rows, which the next stage deduplicates.
    """
    docs = _to_documents_schema(docs)
    duplicate_lines = find_duplicate_lines(docs)
    cleaned_df = duplicate_lines.removed_from(
        drop_contained_documents(docs, duplicate_lines.sources())
    )
    is_fragment = (length("text") <= (1 - THRESHOLD) * col("n_chars")) | (
        size(whitespace_words(col("text"))) < QualityRules().min_words
    )
    return _to_documents_schema(
        cleaned_df.filter(expr("n_exact + n_near = 0") | ~is_fragment)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by smallest id. All texts with no words are kept."""
    return _to_documents_schema(drop_near_duplicates(_to_documents_schema(docs)))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null texts are kept."""
    return _to_documents_schema(
        drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences. Texts with no tokens are returned without a bin."""
    return pack_documents(docs, Tokenizer.load(TOKENIZER_FILE).count("text"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared work directory."""
    work_dir = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        with temporary_checkpoints(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{work_dir}/{stage_name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{stage_name}")
    return docs


def _to_documents_schema(docs: DataFrame) -> DataFrame:
    n_chars = length("text").cast("bigint").alias("n_chars")
    return docs.select("doc_id", "text", "lang", "source", n_chars)
