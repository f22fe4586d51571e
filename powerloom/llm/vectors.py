"""Vectors in Arrow batches as NumPy arrays, and groups of linked rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def finite_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and components (as doubles) of the vectors of `column`, for each length.

    Vectors that are null or hold a null, infinite or undefined component are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    held = np.maximum(lengths, 0)
    starts = np.cumsum(held) - held
    for length in np.unique(lengths[lengths >= 0]):
        places = np.flatnonzero(lengths == length)
        found = values[starts[places, None] + np.arange(length)]
        whole = np.isfinite(found).all(axis=1)
        yield places[whole], found[whole]


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of `root` (each row's smallest known partner) that the links `a`-`b` connect one smallest member, in place."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != (up := root[root])).any():
            root[:] = up
