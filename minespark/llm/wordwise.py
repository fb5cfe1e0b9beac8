"""Tokenize each distinct word of a corpus once and cache the result.

The standard byte-level pre-tokenizer pattern always splits before a space that is followed by non-whitespace,
so the segments between such spaces can be tokenized independently.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from minespark.llm.batches import to_list_array, lengths_to_offsets

# Larger slices amortize each word lookup over more occurrences.
SLICE_BYTES = 4 << 20

_CACHE_BYTES = 12 << 20
_WHITESPACE_LEAD_BYTES = 128
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]


class CachedWordTokenizer:
    """Cached equivalent of calling ``tokenize`` on whole texts. ``token_bytes`` maps token ids to byte lengths."""

    def __init__(self, tokenize: Callable[[str], np.ndarray], token_bytes: np.ndarray):
        self._tokenize_row = tokenize
        self._token_bytes = token_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = _strings_to_buffers(texts)
        is_word_start = _word_starts(data)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = _strings_from_buffers(data, word_offsets).dictionary_encode()
        tokens = self._ids_of(words.dictionary).take(words.indices)
        return to_list_array(
            tokens.values.to_numpy(),
            tokens.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _ids_of(self, words: pa.StringArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words, self._ids = (
                cache[: len(cache) // 2] for cache in (self._words, self._ids)
            )
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        if len(cache_misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
            self._ids = pa.concat_arrays(
                [self._ids, self._tokenize(words.take(cache_misses))]
            )
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.StringArray) -> pa.ListArray:
        """Tokenize words in concatenated batches. A word without a leading space delimiter starts a new batch."""
        data, offsets = _strings_to_buffers(words)
        continues_batch = _word_starts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        continues_batch[::_WHITESPACE_LEAD_BYTES] = False
        batches = _strings_from_buffers(
            data, offsets[np.append(~continues_batch, True)]
        ).to_pylist()
        token_ids = np.concatenate(list(map(self._tokenize_row, batches)))
        return to_list_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
        )


def _strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string array."""
    strings = strings.cast(pa.string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking the spaces that are definitely followed by non-whitespace."""
    is_non_whitespace = np.arange(256) > ord(" ")
    is_non_whitespace[_WHITE_SPACE_LEADS] = False
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == ord(" ")) & is_non_whitespace[data[1:]]
    return is_word_start
