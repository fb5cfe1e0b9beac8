"""Dictionary-encode the words in a batch of texts, so each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from minespark.llm.batches import lengths_to_offsets

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio, an odd constant with well-distributed bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Word occurrences in order, each stored as its index in ``vocabulary`` (``code``) and its source ``row``."""

    vocabulary: pa.StringArray
    code: np.ndarray
    row: np.ndarray
    rows: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
        return cls.listed(pc.ascii_split_whitespace(texts))

    @classmethod
    def listed(cls, word_lists: pa.ListArray) -> "Words":
        """Build from pre-tokenized texts, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        row_indices = np.repeat(
            np.arange(len(word_lists)), word_lists.value_lengths().to_numpy()
        )
        is_nonempty = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
        return cls(
            encoded.dictionary,
            codes[is_nonempty],
            row_indices[is_nonempty],
            len(word_lists),
        )

    def count(self, where: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the words selected by ``where`` in each text."""
        return np.bincount(self.row[where], minlength=self.rows)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, one integer per vocabulary entry, over the words of each text."""
        word_values = vocab_values.to_numpy(zero_copy_only=False)[self.code]
        return np.diff(
            lengths_to_offsets(word_values)[
                np.searchsorted(self.row, np.arange(self.rows + 1))
            ]
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and 64-bit hash of each n-gram of ``width`` words. A shorter text is one n-gram."""
        hashes = hash_strings(self.vocabulary)[self.code]
        # Zero-pad each text so that no window spans two texts.
        positions = np.arange(len(hashes)) + self.row * width
        padded = np.zeros(len(hashes) + (self.rows + 1) * width, np.uint64)
        padded[positions] = hashes
        window_hashes = padded[:-width]
        for shift in range(1, width):
            window_hashes = mix64(window_hashes) + padded[shift : shift - width]
        offsets = lengths_to_offsets(self.count())
        last_start = np.maximum(offsets[1:] - width, offsets[:-1])
        starts = np.flatnonzero(np.arange(len(hashes)) <= last_start[self.row])
        return starts, mix64(window_hashes[positions[starts]])


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) * _MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))
