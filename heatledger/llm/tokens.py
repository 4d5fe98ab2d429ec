"""Token counting with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from heatledger.llm import arrays

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PORTION_BYTES = 2**21
_REMEMBERED_WORDS = 2**18


def default_vocabulary() -> str:
    """Return the path of the 50,000-token rank file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def build_encoding(rank_file: bytes) -> tiktoken.Encoding:
    """Build a tiktoken encoding from the contents of a rank file."""
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def token_count(text: Column | str, vocab_path: str | None = None) -> Column:
    """Count the tokens in ``text`` (0 for null). The vocabulary is serialized with the UDF."""
    rank_file = Path(vocab_path or default_vocabulary()).read_bytes()

    @arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _TokenCountCache(build_encoding(rank_file))
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for chunk in arrays.chunk_slices(
                arrays.byte_lengths(texts), _PORTION_BYTES
            ):
                words, offsets = _words(*arrays.flatten_bytes(texts[chunk]))
                tokens_per_word = cache.of(words.dictionary)
                counts[chunk] = np.diff(
                    arrays.counts_to_offsets(tokens_per_word[words.indices.to_numpy()])[
                        offsets
                    ]
                )
            yield pa.array(counts)

    return count(text)


class _TokenCountCache:
    """Bounded cache of per-word token counts with least-frequently-used (LFU) eviction."""

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        self._encode = encoding.encode_ordinary
        tokens = encoding.token_byte_values()
        self._token_bytes = np.zeros(encoding.n_vocab, np.int64)
        self._token_bytes[[*map(encoding.encode_single_token, tokens)]] = [
            *map(len, tokens)
        ]
        self._words = pa.array([], pa.binary())
        self._counts = np.zeros(0, np.int64)
        self._uses = np.zeros(0, np.int64)

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each word. ``words`` must not contain duplicates."""
        cache_idx = (
            pc.index_in(words, self._words).fill_null(-1).to_numpy().astype(np.int64)
        )
        is_miss = cache_idx < 0
        new_words = words.filter(is_miss)
        cache_idx[is_miss] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._counts = np.concatenate([self._counts, self._tokenized(new_words)])
        self._uses = np.concatenate([self._uses, np.zeros(len(new_words), np.int64)])
        self._uses[cache_idx] += 1
        counts = self._counts[cache_idx]
        if len(self._words) > _REMEMBERED_WORDS:
            most_used = np.argsort(self._uses, kind="stable")[-_REMEMBERED_WORDS:]
            self._words = self._words.take(most_used)
            self._counts, self._uses = self._counts[most_used], self._uses[most_used]
        return counts

    def _tokenized(self, words: pa.Array) -> np.ndarray:
        """Tokenize ``words`` and return the token count of each.

        Words that start with a space and end in visible ASCII cannot merge when concatenated in
        any order, so they are batched into a single encoder call.
        """
        data, offsets = arrays.flatten_bytes(words)
        is_batchable = (data[offsets[:-1]] == 0x20) & _is_visible_ascii(
            data[offsets[1:] - 1]
        )
        counts = np.zeros(len(words), np.int64)
        batch_data, batch_offsets = arrays.flatten_bytes(words.filter(is_batchable))
        try:
            token_ends = np.cumsum(
                self._token_bytes[self._encode(batch_data.tobytes().decode())]
            )
            counts[is_batchable] = np.diff(
                np.searchsorted(token_ends, batch_offsets, "right")
            )
        except UnicodeDecodeError:
            is_batchable[:] = False
        unbatched = words.filter(~is_batchable).to_pylist()
        counts[~is_batchable] = [
            len(self._encode(word.decode(errors="replace"))) for word in unbatched
        ]
        return counts


def _is_visible_ascii(data: np.ndarray) -> np.ndarray:
    return (data > 0x20) & (data < 0x7F)


def _words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded words before each space that follows visible ASCII.

    No token can span such a boundary, so each distinct word needs to be tokenized only once.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & _is_visible_ascii(data[:-1])
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = arrays.binary_array(data, np.diff(word_offsets)).dictionary_encode()
    return words, np.searchsorted(word_offsets, offsets)
