import random

import pytest

import corpus_pipeline
from pointstream.llm import remnants
from pointstream.llm.documents import doc_key
from pointstream.llm.line_dedup import find_duplicate_lines
from tests.llm.support import (
    documents,
    sort_records,
    make_random_text,
    with_conflicting_columns,
)
from tests.llm.test_jaccard import shingle_set
from tests.support import rows

FOOTER = make_random_text(9, 99)
LINES = [make_random_text(70, seed) for seed in range(4)]


def replace_leading_words(line, n_words):
    return " ".join(["x"] * n_words + line.split()[n_words:])


def test_drops_document_contained_in_source_of_its_longest_removed_line(
    spark, as_if_huge, small_batches, monkeypatch
):
    monkeypatch.setattr(remnants, "DOCUMENTS_PER_LOT", 70)
    rng, original = random.Random(0), "\n".join(LINES)
    near_duplicates = [
        "\n".join(
            [
                replace_leading_words(LINES[0], i % 2),
                FOOTER,
                f"{LINES[1]} {make_random_text(n, 100 + i)}",
            ]
        )
        for i, n in enumerate(rng.choices(range(20, 70), k=150))
    ]
    records = [
        (0, f"{FOOTER}\n{FOOTER}"),
        (1, original),
        *enumerate(near_duplicates, 2),
    ]
    records += [
        (None, LINES[2]),
        *[(900, LINES[3])] * 2,
        (901, None),
        (902, ""),
        *[(903, "a")] * 2,
    ]
    docs_df = with_conflicting_columns(documents(spark, records))
    sources_df = find_duplicate_lines(docs_df).sources()
    # Only the first occurrence of the edited line (doc 3) is matched to the original as a
    # near-duplicate. Later occurrences are exact duplicates of it, so their source is doc 3.
    expected_sources = {
        doc_id: 3 if doc_id > 3 and doc_id % 2 else 1 for doc_id in range(2, 152)
    } | {None: 1, 900: 1}
    assert (
        dict(rows(sources_df.selectExpr("doc.doc_id AS own", "source.doc_id")))
        == expected_sources
    )

    def is_contained_in_source(doc_id, text):
        shingles = shingle_set(text, 5)
        return (
            doc_id in expected_sources
            and len(shingles - shingle_set(records[expected_sources[doc_id]][1], 5))
            <= len(shingles) / 4
        )

    deduplicated_df = remnants.drop_contained_documents(docs_df, sources_df)
    expected = sort_records(
        record for record in records if not is_contained_in_source(*record)
    )
    assert (
        deduplicated_df.columns == docs_df.columns
        and rows(deduplicated_df, "doc_id", "text") == expected
    )
    assert 30 < len(expected) < 130


def test_drops_near_duplicate_even_if_most_lines_are_below_similarity_threshold(spark):
    near_duplicate_lines = [
        LINES[0],
        *(replace_leading_words(line, 5) for line in LINES[1:]),
    ]
    quoting_lines = [LINES[0], make_random_text(200, 9)]
    docs_df = documents(
        spark,
        ["\n".join(lines) for lines in (LINES, near_duplicate_lines, quoting_lines)],
    )
    deduplicated_df = corpus_pipeline.deduplicate_lines(spark, docs_df, "")
    assert rows(deduplicated_df, "doc_id", "text") == [
        (0, "\n".join(LINES)),
        (2, quoting_lines[1]),
    ]


def test_document_with_missing_source_is_not_compared_with_other_documents(spark):
    docs_df = documents(spark, [LINES[0], LINES[0], LINES[1]])
    keys_df = docs_df.select(doc_key())
    original_key, duplicate_key, missing_key = sorted(
        row.doc for row in keys_df.collect()
    )
    schema = keys_df.selectExpr("doc", "doc AS source").schema
    sources_df = spark.createDataFrame(
        [(duplicate_key, original_key), (original_key, missing_key)], schema
    )
    assert rows(
        remnants.drop_contained_documents(docs_df.filter("doc_id < 2"), sources_df),
        "doc_id",
    ) == [(0,)]


def test_rejects_threshold_above_one(spark):
    with pytest.raises(ValueError, match="threshold"):
        remnants.drop_contained_documents(
            documents(spark, []), documents(spark, []), threshold=1.5
        )
