"""Tests for the predefined queries and the pipeline, on the input tables and synthetic edge cases."""

import hashlib

import duckdb
import pytest

import corpus_pipeline
from pointstream.llm import queries, queries_sql
from pointstream.llm.tables import SCHEMAS, read_table
from pointstream.plans.small_frames import create_small_df
from tests.llm.support import (
    documents,
    sort_records,
    make_random_text,
    with_conflicting_columns,
)
from tests.llm.test_sanitisation import reference_matches
from tests.support import rows

BENCHMARK_ITEM = make_random_text(30, 99)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.license_statements, queries_sql.LICENSE_STATEMENTS_BASE),
        (queries.url_verdicts, queries_sql.URL_VERDICTS_BASE),
        (queries.document_quality, queries_sql.DOCUMENT_QUALITY_BASE),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, tables).select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    sort_key = expected.column_names[0]
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )


def test_personal_data_spans_match_reference_regexes(spark, tables):
    texts = dict(rows(read_table(spark, tables, "documents"), "doc_id", "text"))
    results = queries.personal_data_spans(spark, tables).collect()
    assert len(results) == len(texts)
    for row in results:
        matches = reference_matches(texts[row.doc_id])
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in matches
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row.spans.startswith(expected_spans)
        for kind in queries.BASE_PII_TYPES:
            assert row[f"n_{kind}"] == sum(match[0] == kind for match in matches)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_small_df(spark, [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_pipeline_stage_drops_expected_documents(spark, folder):
    body = make_random_text(200, 1)
    footer = make_random_text(9, 2)
    records = [
        (0, f"Home | News | Shop\n{body}\n{footer}"),
        (1, None),
        (2, "BUY!!! NOW!!! " * 30),
        (3, f"{body}\n{footer}"),
        (4, f"{make_random_text(50, 3)}\n{footer}"),
        (5, f"Two new words {body}"),
        (6, f"{make_random_text(100, 4)} {BENCHMARK_ITEM}"),
        *[(7, make_random_text(40, 5))] * 2,
        (8, f"{make_random_text(15, 7)} {body}"),
        (None, make_random_text(20_000, 6)),
    ]
    docs_df, ids_after_stage = documents(spark, records), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, with_conflicting_columns(docs_df), folder).write.parquet(
            f"{folder}/{name}"
        )
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.dtypes == documents(spark, []).dtypes
        ids_after_stage.append([doc_id for (doc_id,) in rows(docs_df, "doc_id")])
    assert ids_after_stage == [
        [None, 0, 3, 4, 5, 6, 7, 7, 8],
        [None, 0, 4, 6, 7, 7, 8],
        [None, 0, 4, 6, 7],
        [None, 0, 4, 7],
    ]
    expected_texts = [
        f"{body}\n{footer}",
        make_random_text(50, 3),
        make_random_text(40, 5),
        make_random_text(20_000, 6),
    ]
    assert rows(docs_df, "text", "n_chars") == sort_records(
        (text, len(text)) for text in expected_texts
    )
    packed_df = corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(docs_df), folder
    )
    assert rows(packed_df.filter("piece = 0"), "doc_id") == rows(docs_df, "doc_id")


def test_line_deduplication_fully_drops_multiline_near_duplicate(spark, folder):
    lines = [make_random_text(30, seed) for seed in range(10)]
    reworded = " ".join(
        "x" if i % 10 == 0 else word for i, word in enumerate(lines[0].split())
    )
    doc_lines = [
        lines,
        [reworded, *lines[1:]],
        [lines[1], make_random_text(19, 20)],
        [lines[1], make_random_text(20, 21)],
    ]
    docs_df = documents(spark, list(map("\n".join, doc_lines)))
    deduplicated_df = corpus_pipeline.deduplicate_lines(spark, docs_df, folder)
    assert rows(deduplicated_df, "doc_id", "text") == [
        (0, "\n".join(lines)),
        (3, make_random_text(20, 21)),
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[1:]))
def test_downstream_stages_preserve_null_and_empty_texts(spark, folder, stage):
    docs_df = with_conflicting_columns(
        documents(
            spark, [(None, None), (1, ""), (2, " \n"), (3, make_random_text(30, 1))]
        )
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, folder)
    assert rows(result_df, "doc_id") == rows(docs_df, "doc_id")


def test_pipeline_handles_empty_input(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, folder)) == []
