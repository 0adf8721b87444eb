"""Encode texts as token ids within a Spark task."""

import os
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallywire.llm.arrays import sizes_to_offsets, concat_ranges, split_words

CACHE_BYTES = 24 << 20
# Tokenizer call overhead is comparable to encoding a word, so batch words using a rare separator character.
_WORDS_PER_CALL = 128
_SEPARATOR = "`"


@dataclass(frozen=True)
class TokenizerConfig:
    """The path to a ``tokenizers`` file and the end-of-document token id.

    Enable ``word_by_word`` only if the tokenizer drops whitespace and never merges across it. Each distinct
    word is then encoded once and cached, which gives the same ids several times faster.
    """

    tokenizer_file: str
    end_id: int
    word_by_word: bool = False


class Encoder:
    """Encodes texts with the tokenizer serialized in ``tokenizer_json``."""

    def __init__(self, tokenizer_json: str, config: TokenizerConfig):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenization = config
        self._known = pa.chunked_array([], pa.string())
        self._known_ids = np.empty(0, np.uint32)
        self._known_sizes = np.empty(0, np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text, including the end-of-document id."""
        if self._tokenization.word_by_word:
            words = split_words(texts.cast(pa.string()))
            vocab_token_ids, sizes = self._recall(words.vocabulary)
            ids = vocab_token_ids[
                concat_ranges(sizes_to_offsets(sizes)[words.codes], sizes[words.codes])
            ]
            lengths = words.sum_by_text(sizes[words.codes])
        else:
            ids, lengths = self._encode(texts.to_pylist())
        return (
            np.insert(ids, np.cumsum(lengths), self._tokenization.end_id),
            lengths + 1,
        )

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int32
        )

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``words`` as one string, or individually if the result cannot be split on the separator id."""
        separator_ids, _ = self._encode([_SEPARATOR])
        ids, _ = self._encode([f" {_SEPARATOR} ".join([*words, ""])])
        if len(separator_ids) != 1 or len(
            ends := np.flatnonzero(ids == separator_ids)
        ) != len(words):
            return self._encode(words)
        return ids[ids != separator_ids], (np.diff(ends, prepend=-1) - 1).astype(
            np.int32
        )

    def _recall(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and token count of each distinct word.

        New words are cached until the cache is full; common words tend to appear before then.
        """
        vocab_indices = pc.index_in(self._known, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        uncached = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))

        uncached_words = uncached.to_numpy(zero_copy_only=False).tolist()
        word_batches = (
            uncached_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        )
        encoded_batches = map(self._encode_together, word_batches)
        ids, sizes = map(
            np.concatenate, zip((self._known_ids, self._known_sizes), *encoded_batches)
        )
        if self._known.nbytes < CACHE_BYTES:
            self._known, self._known_ids, self._known_sizes = (
                pa.chunked_array([*self._known.chunks, uncached]),
                ids,
                sizes,
            )
        return (
            ids[
                concat_ranges(
                    sizes_to_offsets(sizes)[cache_indices], sizes[cache_indices]
                )
            ],
            sizes[cache_indices],
        )
