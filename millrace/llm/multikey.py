"""Multikey quicksort (Bentley and Sedgewick, SODA 1997) on the rows of a byte matrix."""

import numpy as np


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows. The row length must be a multiple of eight.

    Each partition is split three ways around a pivot symbol at its current depth. Only the equal
    partition advances to the next symbol, so a common prefix is read once. A symbol is eight bytes,
    and each split is vectorized across all active partitions.
    """
    num_rows = len(strings)
    symbols_per_row = strings.shape[1] // 8
    symbols = _as_uint64_symbols(strings).astype(np.uint64).ravel()
    order = np.arange(num_rows)
    rng = np.random.default_rng(0)
    # ``rows`` concatenates the active partitions; ``offsets`` holds each partition's start in the output.
    rows = order.copy()
    sizes = np.array([num_rows])
    offsets = np.array([0])
    depths = np.array([0])
    while len(rows):
        starts = np.cumsum(sizes) - sizes
        keys = symbols[rows * symbols_per_row + np.repeat(depths, sizes)]
        pivot = np.repeat(
            keys[starts + (rng.random(len(sizes)) * sizes).astype(np.intp)], sizes
        )
        is_less, is_greater = keys < pivot, keys > pivot
        num_less, num_greater = (
            np.add.reduceat(mask, starts, dtype=np.intp)
            for mask in (is_less, is_greater)
        )
        rows = rows[
            np.concatenate(
                [
                    np.flatnonzero(mask)
                    for mask in (is_less, is_less == is_greater, is_greater)
                ]
            )
        ]
        offsets = np.concatenate(
            [offsets, offsets + num_less, offsets + sizes - num_greater]
        )
        depths = np.concatenate([depths, depths + 1, depths])
        sizes = np.concatenate([num_less, sizes - num_less - num_greater, num_greater])

        order[
            np.arange(len(rows))
            + np.repeat(offsets - (np.cumsum(sizes) - sizes), sizes)
        ] = rows
        is_active = (sizes > 1) & (depths < symbols_per_row)
        active = np.flatnonzero(is_active)
        rows = rows[np.repeat(is_active, sizes)]
        sizes = sizes[active]
        offsets = offsets[active]
        depths = depths[active]
    return order


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, in bytes; 0 for the first row."""
    lcp = np.zeros(len(strings), np.int32)
    mismatches = np.ones((max(len(strings) - 1, 0), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[:, :-1])
    lcp[1:] = mismatches.argmax(axis=1)
    return lcp


def _as_uint64_symbols(strings: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(strings).view(">u8")
