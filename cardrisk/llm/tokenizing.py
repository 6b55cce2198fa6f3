"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import json
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardrisk.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    is_whitespace,
    counts_to_offsets,
    ranges,
)
from cardrisk.llm.corpus import WHITESPACE

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_SEPARATOR = "\n"
_WORDS_PER_CALL = 256
_MOST_REMEMBERED_BYTES = 2**26
# Words per chunk, small enough for the intermediate arrays to fit in the CPU cache.
_STEP = 8192


class Encoder:
    """A tokenizer built from the contents of its vocabulary file.

    Many vocabularies encode each word independently and discard whitespace. For those, each distinct word is encoded
    once and cached, up to a fixed memory limit. This produces the same ids several times faster.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and per-text offsets. No special tokens are added."""
        if not self._by_word:
            return _encode_sequentially(self._tokenizer, texts.to_pylist())
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_offsets(data, text_offsets)
        untrimmed_words = to_binary_array(data, word_offsets).dictionary_encode()
        words = pc.ascii_trim_whitespace(
            untrimmed_words.dictionary.view(pa.string())
        ).dictionary_encode()
        ids_by_word = self._recall(words.dictionary)
        starts = ids_by_word.offsets.to_numpy()
        word_indices = words.indices.to_numpy().take(untrimmed_words.indices.to_numpy())
        counts = np.diff(starts).take(word_indices)
        id_offsets = counts_to_offsets(counts)
        cached_ids = ids_by_word.values.to_numpy()
        ids = np.empty(id_offsets[-1], dtype=np.uint32)
        for chunk_start in range(0, len(word_indices), _STEP):
            positions = ranges(
                starts.take(word_indices[chunk_start : chunk_start + _STEP]),
                counts[chunk_start : chunk_start + _STEP],
            )
            ids[id_offsets[chunk_start] :][: len(positions)] = cached_ids.take(
                positions
            )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    @cached_property
    def _by_word(self) -> bool:
        """Whether the vocabulary has an end-of-word suffix and encodes a probe text the same whole as word by word."""
        if not json.loads(self._definition)["model"].get("end_of_word_suffix"):
            return False
        tokenizer = Tokenizer.from_str(self._definition)
        samples = [
            "One.",
            "'s",
            "2",
            "3.",
            "a,b...",
            "é",
            *map(str, tokenizer.get_added_tokens_decoder().values()),
        ]
        probe = (
            "".join(space + sample for space in WHITESPACE for sample in samples) + "  "
        )
        data, offsets = flatten_bytes(pa.array([probe]))
        words = [
            word.strip().decode()
            for word in to_binary_array(
                data, _find_word_offsets(data, offsets)
            ).to_pylist()
        ]
        return np.array_equal(
            _encode_sequentially(tokenizer, [probe])[0],
            _encode_sequentially(tokenizer, words)[0],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._by_word:
            tokenizer.add_special_tokens([_SEPARATOR])
        return tokenizer

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _MOST_REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_words(uncached_words.to_numpy(zero_copy_only=False)),
            ]
        )
        return self._ids.take(cache_indices)

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        """Encode words in batches to reduce tokenizer calls, delimiting them with a separator that no word contains."""
        batches = [
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids, _ = _encode_sequentially(
            self._tokenizer, [_SEPARATOR.join(batch) + _SEPARATOR for batch in batches]
        )
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return pa.LargeListArray.from_arrays(np.append(0, ends), ids[~is_separator])


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of words, including trailing whitespace. A period or comma after a letter starts a word."""
    is_start = np.zeros(len(data) + 1, dtype=bool)
    for chunk_start in range(0, len(data), 8 * _STEP):
        chunk = data[chunk_start : chunk_start + 8 * _STEP + 1]
        is_space = is_whitespace(chunk)
        is_letter = (chunk | 0x20) - ord("a") < 26
        is_punctuation = (chunk == ord(".")) | (chunk == ord(","))
        is_start[chunk_start + 1 : chunk_start + len(chunk)] = (
            is_space[:-1] & ~is_space[1:]
        ) | (is_letter[:-1] & is_punctuation[1:])
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


def _encode_sequentially(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode one text at a time so that each task uses a single core."""
    encoded = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(chain.from_iterable(encoded), np.uint32), counts_to_offsets(
        [len(ids) for ids in encoded]
    )
