"""Small helpers for array code inside tasks."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def dictionary_encode(
    ids: pa.ChunkedArray, classes: np.ndarray | None = None
) -> tuple[pa.Array, np.ndarray]:
    """The distinct ``ids`` in order, by their ``classes`` first if given, and the place of each id among them."""
    encoded = ids.dictionary_encode().combine_chunks()
    codes, keys = encoded.indices.to_numpy(), {"id": encoded.dictionary}
    if classes is not None:
        keys = {"class": np.empty(len(encoded.dictionary), classes.dtype)} | keys
        keys["class"][codes] = classes
    order = pc.sort_indices(
        pa.table(keys), [(name, "ascending") for name in keys]
    ).to_numpy()
    places = np.empty(len(order), np.int32)
    places[order] = np.arange(len(order))
    return encoded.dictionary.take(order), places[codes]


def batch_slices(lengths: np.ndarray, limit: int) -> list[slice]:
    """Consecutive slices of ``lengths`` that each add up to ``limit``, give or take one of them."""
    firsts = np.flatnonzero(np.diff(np.cumsum(lengths) // limit, prepend=-1))
    return [
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(lengths)])
    ]


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both halves of the distinct pairs of 32-bit integers, in order, and the place of each pair among them."""
    pairs, places = np.unique(
        (first.astype(np.int64) << 32) + second + 2**31, return_inverse=True
    )
    return (
        (pairs >> 32).astype(np.int32),
        ((pairs & 0xFFFFFFFF) - 2**31).astype(np.int32),
        places,
    )


def bottom_n_per_group(
    groups: np.ndarray, values: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """The places and ranks of the ``n`` lowest values in each of the sorted ``groups``; ties go to the earlier."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    ranks = np.arange(1, len(groups) + 1) - np.repeat(
        starts, np.diff(starts, append=len(groups))
    )
    return np.lexsort((values, groups))[ranks <= n], ranks[ranks <= n].astype(np.int32)
