"""Batch encoding of texts to token ids using a ``tokenizers`` definition."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tenantlens.llm.support import arrays
from tenantlens.llm.support.arrays import Texts

_WORDS_PER_CALL = 1_000
# True for bytes that cannot start a UTF-8 whitespace character or a special token.
_IS_WORD_START = np.ones(256, bool)
_IS_WORD_START[: ord(" ") + 1] = _IS_WORD_START[[ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]] = (
    False
)


class BatchTokenizer:
    """Produces the same ids as tokenizing each full text, without adding special tokens.

    Byte-level BPE never merges across word boundaries, and most words repeat. For these
    tokenizers, texts are split into words and each distinct word is encoded once. The word cache
    is cleared whenever it exceeds ``max_words`` entries.
    """

    def __init__(self, definition: str, max_words: int = 600_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level_bpe(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._max_words = max_words
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. The column must have no nulls."""
        if not self._by_word:
            encoded = [self._ids([text]) for text in column.to_pylist()]
            offsets = arrays.lengths_to_offsets(list(map(len, encoded)))
            return np.concatenate([np.empty(0, np.uint32), *encoded]), offsets

        texts = Texts.of(column)
        boundaries = _find_word_boundaries(texts)
        words = arrays.pack_binary(texts.data, boundaries).dictionary_encode()
        cache_indices = self._entries(words.dictionary)[words.indices.to_numpy()]
        starts = self._known_offsets[cache_indices]
        counts = self._known_offsets[cache_indices + 1] - starts
        offsets = arrays.lengths_to_offsets(counts)[
            boundaries.searchsorted(texts.offsets)
        ]
        return self._known_ids[arrays.expand_ranges(starts, counts)], offsets

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.binary())
        self._known_ids, self._known_offsets = np.empty(0, np.uint32), np.zeros(
            1, np.int64
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching misses."""
        if len(self._known_words) > self._max_words:
            self._forget()
        matches = (
            pc.index_in(self._known_words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(misses)
        )

        chunks = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        encoded = [self._ids(_concat_words(chunk)) for chunk in chunks]
        ids = np.concatenate([np.empty(0, np.uint32), *encoded])
        ends = arrays.lengths_to_offsets(self._token_bytes[ids]).searchsorted(
            Texts.of(misses).offsets[1:]
        )
        self._known_offsets = np.concatenate(
            [self._known_offsets, len(self._known_ids) + ends]
        )
        self._known_ids = np.concatenate([self._known_ids, ids])
        self._known_words = pa.concat_arrays([self._known_words, misses])
        return cache_indices

    def _ids(self, segments: list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, with one token character per byte."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens_are_plain = all(
        token["content"].isascii()
        and re.fullmatch(r"<[^\s.,]*", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in definition["added_tokens"]
    )
    return (
        added_tokens_are_plain
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not model.get("continuing_subword_prefix")
        and not model.get("end_of_word_suffix")
    )


def _concat_words(words: pa.Array) -> list[str]:
    """Concatenate words wherever the tokenizer will split them again, which speeds up encoding."""
    data, offsets = Texts.of(words)
    starts = offsets[1:-1]
    second_bytes = data[np.minimum(starts + 1, offsets[2:] - 1)]
    splits = starts[(data[starts] != ord(" ")) | ~_IS_WORD_START[second_bytes]]
    return (
        arrays.pack_binary(data, np.r_[0, splits, len(data)])
        .cast(pa.string())
        .to_pylist()
    )


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer regex always splits, regardless of context."""
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(arrays.is_space(data[1:-1])) + 1
    is_plain_space = data[spaces] == ord(" ")
    prev = data[spaces - 1]
    after_word = (prev > ord(" ")) & (prev < 128)
    before_word = _IS_WORD_START[data[spaces + 1]]
    is_boundary[spaces] = after_word | (is_plain_space & before_word)
    is_boundary[spaces[after_word & ~is_plain_space & before_word] + 1] = True

    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punctuation[data[punctuation - 1] - ord("a") < 26]] = True
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
