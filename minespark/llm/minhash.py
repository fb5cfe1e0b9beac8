"""Word shingling, MinHash signatures and exact Jaccard similarity for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from minespark.llm.batches import lengths_to_offsets
from minespark.llm.words import Words, mix64

# Number of shingles hashed per pass, sized to fit in the CPU cache.
_SHINGLES_PER_PASS = 1 << 16
_CELLS_PER_PRODUCT = 1 << 22


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of every lowercased ``width``-word shingle, ordered by row."""
    words = Words.of(pc.utf8_lower(texts))
    starts, hashes = words.windows(width)
    return words.row[starts], hashes


def signatures(
    texts: pa.Array, width: int, length: int, seed: int
) -> list[bytes | None]:
    """Return each text's signature, one byte from each of ``length`` MinHashes, or None if it has no words."""
    rows, hashes = shingles(texts, width)
    counts = np.bincount(rows, minlength=len(texts))
    values = hashes.astype(np.uint32)
    nonempty_rows = np.flatnonzero(counts)
    offsets = lengths_to_offsets(counts[nonempty_rows])
    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=length, dtype=np.uint32) | 1
    )
    minhashes = np.empty((length, len(nonempty_rows)), np.uint32)
    pass_bounds = [
        *np.unique(offsets[:-1] // _SHINGLES_PER_PASS, return_index=True)[1],
        len(nonempty_rows),
    ]
    for start, end in zip(pass_bounds, pass_bounds[1:]):
        pass_values = values[offsets[start] : offsets[end]]
        pass_offsets = offsets[start:end] - offsets[start]
        for multiplier, minhash_row in zip(multipliers, minhashes):
            np.minimum.reduceat(
                pass_values * multiplier, pass_offsets, out=minhash_row[start:end]
            )
    signature_by_row = dict(
        zip(
            nonempty_rows.tolist(),
            (mix64(minhashes.T) >> np.uint64(56)).astype(np.uint8),
        )
    )
    return [
        signature_by_row[row].tobytes() if row in signature_by_row else None
        for row in range(len(texts))
    ]


def within_distance(
    width: int, texts: pa.Array, left: slice, right: slice, distance: float
) -> np.ndarray:
    """Return a mask of text pairs with Jaccard similarity >= ``1 - distance``, using incidence matrix products."""
    rows, hashes = shingles(texts, width)
    order = np.argsort(hashes, kind="stable")
    rows, hashes = rows[order], hashes[order]
    is_new_hash = np.append(True, hashes[1:] != hashes[:-1])
    is_distinct = is_new_hash | np.append(True, rows[1:] != rows[:-1])
    rows = rows[is_distinct]
    is_new_hash = is_new_hash[is_distinct]
    sizes = np.bincount(rows, minlength=len(texts))
    # Skip shingles that occur in only one text, since they cannot contribute to an intersection.
    is_shared = ~(is_new_hash & np.append(is_new_hash[1:], True))
    rows = rows[is_shared]
    columns = np.cumsum(is_new_hash[is_shared]) - 1
    intersections = np.zeros((len(sizes[left]), len(sizes[right])))
    n_columns = columns.max(initial=-1) + 1
    step = max(1, _CELLS_PER_PRODUCT // len(texts))
    for start in range(0, n_columns, step):
        block = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((len(texts), min(step, n_columns - start)), np.float32)
        incidence[rows[block], columns[block] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    # Round to remove the floating-point error from converting a similarity to a distance and back.
    return intersections / (sizes[left, None] + sizes[right] - intersections) >= round(
        1 - distance, 14
    )
