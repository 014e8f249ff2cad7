"""Count tokens using a tiktoken, Hugging Face tokenizers or SentencePiece tokenizer file."""

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from pointstream.llm.arrays import iter_text_slices

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The pre-tokenization pattern for byte-level BPE. Rank files do not include it.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The possible leading bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3]
# tiktoken's regex engine overflows its stack on a run of a million characters, so words longer than
# this are split with the `regex` module. The pattern is the same, so the count is too.
_LONG_WORD_CHARS = 200_000


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file's content, serialised with the tasks so executors need no local copy."""

    file_name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "Tokenizer":
        """Read a ``.tiktoken``, ``.json`` or ``.model`` file, by default in ``$TOKENIZER_DIR``."""
        if Path(file_name).suffix not in _COUNTER_FACTORIES:
            raise ValueError(
                f"a tokenizer file ends in one of {list(_COUNTER_FACTORIES)}, got {file_name}"
            )
        path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file_name)
        return cls(path.name, path.read_bytes())

    @property
    def version(self) -> str:
        """An id that includes the content hash, so counts from different files are never summed."""
        return f"{Path(self.file_name).stem}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def count(self, text: Column | str) -> Column:
        """Count the tokens in the full text, with no special tokens. Null or empty text gives 0."""
        make_counter = _COUNTER_FACTORIES[Path(self.file_name).suffix]
        content = self.content

        @arrow_udf("bigint")
        def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = make_counter(content)
            for batch in batches:
                texts = batch.fill_null("")
                counts = [
                    counter(texts[text_slice]) for text_slice in iter_text_slices(texts)
                ]
                yield pa.array(np.concatenate(counts or [[]]), pa.int64())

        return n_tokens(text)


def _make_tiktoken_counter(content: bytes) -> Callable[[pa.Array], np.ndarray]:
    """Build a counter that encodes each distinct word in a slice once.

    This is exact because no token crosses the start of a word.
    """
    import regex
    import tiktoken

    pairs = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}

    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def count_word_tokens(word: str) -> int:
        if len(word) <= _LONG_WORD_CHARS:
            return len(get_encoder(_SPLIT_PATTERN)(word))
        matches = regex.finditer(_SPLIT_PATTERN, word)
        return sum(len(get_encoder("(?s).+")(match[0])) for match in matches)

    def count_text_tokens(texts: pa.Array) -> np.ndarray:
        words, text_offsets = _split_at_word_boundaries(texts)
        encoded = words.dictionary_encode()
        token_counts = np.fromiter(
            map(count_word_tokens, encoded.dictionary.to_numpy(False)), np.int64
        )
        return np.diff(
            np.append(0, np.cumsum(token_counts[encoded.indices.to_numpy()]))[
                text_offsets
            ]
        )

    return count_text_tokens


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that is guaranteed to start a word.

    Return the words and the offsets at which each text's words begin.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = data[int(bounds[0]) : int(bounds[-1])]
    raw_bytes = np.frombuffer(data, np.uint8)
    bounds = bounds - bounds[0]
    space_offsets = np.flatnonzero(raw_bytes[:-1] == ord(" "))
    is_boundary = np.zeros(len(raw_bytes) + 1, bool)
    is_boundary[
        space_offsets[~np.isin(raw_bytes[space_offsets + 1], _WHITESPACE_LEAD_BYTES)]
    ] = True
    is_boundary[bounds] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data
    )
    return words, np.searchsorted(word_offsets, bounds)


def _make_huggingface_counter(content: bytes) -> Callable[[pa.Array], list[int]]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False))
        for text in texts.to_pylist()
    ]


def _make_sentencepiece_counter(content: bytes) -> Callable[[pa.Array], list[int]]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: [len(model.encode(text)) for text in texts.to_pylist()]


_COUNTER_FACTORIES = {
    ".tiktoken": _make_tiktoken_counter,
    ".json": _make_huggingface_counter,
    ".model": _make_sentencepiece_counter,
}
