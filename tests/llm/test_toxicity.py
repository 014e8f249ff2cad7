"""The insults in this module are nonsense words used as synthetic test data."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pointstream.llm import queries, toxicity
from pointstream.llm.lbfgs import minimise
from pointstream.llm.tables import read_table
from pointstream.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_toxicity_model,
    noisy_or_loss,
    score_toxicity,
)
from pointstream.plans.small_frames import create_small_df
from tests.llm.support import documents, make_random_text, with_conflicting_columns
from tests.support import get_physical_plan, rows

MODEL = ToxicityModel({"zork": 9.0, "gump*": 5.5}, bias=-6.0)


def make_labels_df(spark, records):
    return create_small_df(spark, records, "doc_id bigint, toxic int")


def make_labeled_texts(keys, insults):
    """Yield ``(doc_id, text, toxic_sentence)`` for texts of widely varying length.

    Every fourth text contains one toxic sentence. For the rest, ``toxic_sentence`` is None.
    """
    for doc_id in keys:
        rng = random.Random(doc_id)
        sentences = [
            make_random_text(8, rng.randrange(500))
            for _ in range(rng.choice([1, 5, 20, 200]))
        ]
        toxic_sentence = (
            f"{make_random_text(4, doc_id)[:-1]} {rng.choice(insults)}!"
            if doc_id % 4 == 0
            else None
        )
        sentences.insert(rng.randrange(len(sentences) + 1), toxic_sentence or "")
        yield doc_id, " ".join(sentences), toxic_sentence


def sigmoid(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def test_noisy_or_loss_matches_reference_and_gradient_matches_finite_differences():
    bags = [[[0, 1], [], [2, 2]], [[1]], [], [[0], [2]]]
    is_toxic = np.array([True, False, True, False])
    weights = np.array([1.5, -0.5, 2.0, -3.0])
    sentences = [sentence for bag in bags for sentence in bag]
    encoded = [
        np.array(v)
        for v in (sum(sentences, []), [*map(len, sentences)], [*map(len, bags)])
    ]

    def reference_loss(w):
        p_clean = [
            math.prod(1 - sigmoid(w[s].sum() + w[-1]) for s in bag) for bag in bags
        ]
        p_clean = np.array(p_clean) * math.exp(-1e-4)
        return -np.log(np.where(is_toxic, 1 - p_clean, p_clean)).sum()

    loss, gradient = noisy_or_loss(weights, *encoded, is_toxic)
    numerical_gradient = [
        (reference_loss(weights + d) - reference_loss(weights - d)) / 2e-6
        for d in np.eye(4) * 1e-6
    ]
    assert [loss, *gradient] == pytest.approx(
        [reference_loss(weights), *numerical_gradient]
    )


def test_optimiser_converges_on_ill_conditioned_problem():
    curvature = np.logspace(0, 3, 8)
    optimum = np.arange(8.0)

    def evaluate(point):
        return curvature @ (point - optimum) ** 2, 2 * curvature * (point - optimum)

    assert minimise(evaluate, np.zeros(8), 200) == pytest.approx(optimum, abs=1e-3)


def test_model_trained_on_document_labels_locates_toxic_sentences(
    spark, monkeypatch, either_size
):
    monkeypatch.setattr(toxicity, "_ENCODED_BYTES_PER_TASK", 50_000)
    train_docs = list(
        make_labeled_texts(range(400), ["Zork", "gumpy", "gumped", "gumper", "gumping"])
    )
    labels_df = make_labels_df(
        spark,
        [
            (doc_id, int(toxic_sentence is not None))
            for doc_id, _, toxic_sentence in train_docs
        ],
    )
    model = fit_toxicity_model(
        documents(spark, [doc[:2] for doc in train_docs]), labels_df
    )

    test_docs = list(make_labeled_texts(range(400, 600), ["ZORK", "gumpish"]))
    scored_rows = score_toxicity(
        documents(spark, [doc[:2] for doc in test_docs]), model
    ).collect()
    offending_by_id = {
        row.doc_id: [row.text[s.start : s.end] for s in row.offending]
        for row in scored_rows
    }
    assert offending_by_id == {
        doc_id: [toxic_sentence] if toxic_sentence else []
        for doc_id, _, toxic_sentence in test_docs
    }
    assert all(row.flagged == bool(row.offending) for row in scored_rows)


def test_combines_scores_by_noisy_or_and_reports_minimal_offending_sentences(spark):
    text = "𝒳 is 3.14! Gumpy day \n\nA gump. gump gump? Gumps。ok"
    row = score_toxicity(documents(spark, [text]), MODEL).first()
    sentence_score = sigmoid(-0.5)
    assert row.score == pytest.approx(
        1 - (1 - sentence_score) ** 4 * (1 - sigmoid(-6)) ** 2
    )
    assert (row.n_sentences, row.flagged) == (6, True)
    assert [(text[start:end], score) for start, end, score in row.offending] == [
        ("Gumpy day", pytest.approx(sentence_score)),
        ("A gump.", pytest.approx(sentence_score)),
    ]


def test_edge_case_rows(spark, capsys):
    long_text = f"{make_random_text(200_000, 1)} {'.' * 10**5}x {'!' * 10**5} You zork"
    records = [
        (None, None),
        (1, ""),
        (2, " \n"),
        *[(3, "zork. zork!")] * 2,
        (4, long_text),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, records)), MODEL
    )
    assert "Exchange" not in get_physical_plan(scored_df, capsys)
    assert rows(
        scored_df, "doc_id", F.round("score", 1), "flagged", "offending.end"
    ) == [
        *[(doc_id, 0, False, []) for doc_id in (None, 1, 2)],
        *[(3, 1, True, [5, 11])] * 2,
        (4, 1, True, [len(long_text)]),
    ]
    assert rows(score_toxicity(documents(spark, []), MODEL)) == []


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(None, 1), (0, None), (9, 1)],
        [(0, 0)],
        [(1, 1)],
        [(0, 1), (0, 0), (1, 1), (2, 0)],
    ],
)
def test_degenerate_labels_produce_bias_only_model(spark, labels):
    docs_df = with_conflicting_columns(
        documents(spark, [(0, "Some text."), (1, None), *[(2, "More.")] * 2])
    )
    model = fit_toxicity_model(
        docs_df, with_conflicting_columns(make_labels_df(spark, labels))
    )
    assert model.weights == {} and math.isfinite(model.bias)


def test_label_sampling_is_bounded_and_deterministic(spark):
    labels_df = spark.range(5_000).selectExpr("id AS doc_id", "id % 2 AS toxic")
    first, second = (
        rows(
            toxicity._sample_labels(
                labels_df.repartition(n), TrainingConfig(max_examples=300)
            )[0]
        )
        for n in (1, 5)
    )
    assert (
        first == second
        and len(first) == 300
        and 2_200 < np.mean(first, axis=0)[0] < 2_800
    )


def test_model_save_load_round_trip(spark, tmp_path):
    MODEL.save(spark, str(tmp_path / "model"))
    assert ToxicityModel.load(spark, str(tmp_path / "model")) == MODEL


def test_recall_and_false_positive_rate_on_holdout_set(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    labels_df = read_table(spark, input_dir, "labels")
    scored_rows = rows(queries.toxicity_scores(spark, input_dir))
    assert all(
        row[1] == (zlib.crc32(str(row[0]).encode()) % 3 == 1) for row in scored_rows
    )
    true_labels = dict(rows(labels_df, "doc_id", "toxic"))
    for label, min_rate, max_rate in ((1, 0.8, 1), (0, 0, 0.01)):
        predictions = [
            row[3] for row in scored_rows if row[1] and true_labels.get(row[0]) == label
        ]
        assert min_rate <= np.mean(predictions) <= max_rate


def test_holdout_labels_do_not_leak_into_training(spark, tables, tmp_path):
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels_df = read_table(spark, tables, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{tables}/documents.parquet")
    original_scores, flipped_scores = (
        dict(rows(queries.toxicity_scores(spark, input_dir), "doc_id", "score"))
        for input_dir in (tables, str(tmp_path))
    )
    assert original_scores == pytest.approx(flipped_scores, abs=1e-6)
