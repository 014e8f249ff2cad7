import base64
import random

import pytest
import sentencepiece
import tiktoken
import tokenizers

from pointstream.llm import arrays, tokens
from pointstream.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from pointstream.llm.tokens import Tokenizer
from pointstream.plans.small_frames import create_small_df
from tests.llm.support import documents, make_random_text, with_conflicting_columns
from tests.support import inject_commit_failure, rows

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
COUNTS_SCHEMA = "doc_id long, source string, lang string, tokenizer string, n_tokens long, n_bytes long"


def make_reference_encoder(tokenizer):
    if tokenizer.file_name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer.content
        ).encode
    if tokenizer.file_name.endswith(".json"):
        hf_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.content.decode())
        hf_tokenizer.encode_special_tokens = True
        return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids
    pairs = map(bytes.split, tokenizer.content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "t", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode


@pytest.mark.parametrize(
    "name",
    [
        "byte_bpe_50k.tiktoken",
        "byte_bpe_multi_50k.tiktoken",
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
    ],
)
def test_token_counts_match_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 300)
    monkeypatch.setattr(tokens, "_LONG_WORD_CHARS", 8)
    rng = random.Random(0)
    fragments = [
        *"   \n\t\xa0\x85\u2003\u3000\x1c—«'.7é中😀",
        "the",
        "'s",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(400)] + [
        None,
        make_random_text(50_000, 1),
    ]
    tokenizer = Tokenizer.load(name)
    encode = make_reference_encoder(tokenizer)
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts)).coalesce(1), tokenizer
    )
    assert rows(counts_df, "doc_id", "n_tokens") == [
        (doc_id, len(encode(text or ""))) for doc_id, text in enumerate(texts)
    ]


def test_long_texts_without_space_delimited_words_are_counted_exactly(spark):
    texts = [" " * 1_100_000, "information\n" * 100_000, "information," * 100_000]
    counts_df = count_tokens(
        documents(spark, texts), Tokenizer.load("byte_bpe_50k.tiktoken")
    )
    assert rows(counts_df, "doc_id", "n_tokens") == [
        (0, 1_100_000),
        (1, 200_000),
        (2, 200_000),
    ]


def test_tokenizer_version_changes_with_content():
    assert Tokenizer("a.json", b"1").version != Tokenizer("a.json", b"2").version


def counts(spark, *records):
    return create_small_df(spark, records, COUNTS_SCHEMA).coalesce(1)


def test_ledger_aggregates_out_of_order_inserts_deletes_and_updates(spark, tmp_path):
    duplicate_row = (1, "web", "en", "v1", 10, 40)
    deleted_row = (2, "books", "en", "v1", 5, 20)
    old_row = (3, None, None, "v1", None, 9)
    new_row = (3, None, "de", "v1", 4, 9)
    batches = {
        "delete": build_delete_deltas(counts(spark, deleted_row)),
        "insert": build_insert_deltas(
            counts(
                spark,
                duplicate_row,
                duplicate_row,
                deleted_row,
                old_row,
                (None, "web", "en", "v2", 8, 40),
            )
        ),
        "revise": build_update_deltas(counts(spark, old_row), counts(spark, new_row)),
        "nothing": build_insert_deltas(counts(spark)),
    }
    ledger = TokenLedger(spark, str(tmp_path))
    assert rows(ledger.totals()) == []
    assert all(
        ledger.commit(deltas_df, batch_id) for batch_id, deltas_df in batches.items()
    )
    ledger = TokenLedger(spark, str(tmp_path))
    assert not any(
        ledger.commit(deltas_df, batch_id) for batch_id, deltas_df in batches.items()
    )
    assert rows(ledger.totals()) == [
        (None, "de", "v1", 1, 4, 9),
        ("web", "en", "v1", 2, 20, 80),
        ("web", "en", "v2", 1, 8, 40),
    ]
    subtotals_df = ledger.rollup().filter(
        "tokenizer = 'v1' AND source IS NULL AND lang IS NULL"
    )
    assert rows(subtotals_df, "level", "n_tokens") == [("all", 24), ("source", 4)]
    with pytest.raises(ValueError, match="other rows"):
        ledger.commit(batches["insert"], "delete")


@pytest.mark.parametrize("moment", ["before", "after"])
def test_retrying_interrupted_commit_is_idempotent(
    spark, tmp_path, monkeypatch, moment
):
    deltas_df = build_insert_deltas(counts(spark, (1, "web", "en", "v1", 10, 40)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        inject_commit_failure(patch, moment)
        TokenLedger(spark, str(tmp_path)).commit(deltas_df, 0)
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.commit(deltas_df, 0) == (moment == "before")
    assert rows(ledger.totals(), "n_tokens") == [(10,)]


def test_streaming_query_commits_each_micro_batch(spark, tmp_path):
    for doc_id in range(2):
        batch_df = counts(spark, (doc_id, "web", "en", "v1", 10, 40))
        batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
    reader = spark.readStream.schema(COUNTS_SCHEMA).option("maxFilesPerTrigger", 1)
    ledger = TokenLedger(spark, str(tmp_path / "ledger"))
    writer = build_insert_deltas(
        reader.parquet(str(tmp_path / "inbox"))
    ).writeStream.trigger(availableNow=True)
    query = writer.foreachBatch(ledger.commit).start(
        checkpointLocation=str(tmp_path / "stream")
    )
    query.awaitTermination()
    assert rows(ledger.totals()) == [("web", "en", "v1", 2, 20, 80)]
