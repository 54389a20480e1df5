"""Sparse suffix array entries, and task-local operations on bounded chunks of them.

A *window* is a substring of the minimum repeat length. Each window has an *anchor*: the position of its
lowest-hashing byte n-gram (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). The anchor depends
only on the window's contents, so equal windows have anchors at the same offset, and sorting only the
suffixes that start at anchors misses no repeats. Adjacent windows usually share an anchor, so one
suffix and its surrounding bytes represent dozens of windows.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from millrace.llm.batches import GOLDEN_RATIO_64
from millrace.llm.multikey import multikey_quicksort, common_prefix_lengths

# A suffix represents the windows that start from ``far`` to ``near`` bytes before its anchor.
POSITION_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<i8"),
        ("anchor", "<i4"),
        ("near", "<i2"),
        ("far", "<i2"),
    ]
)
SPAN_DTYPE = np.dtype(
    [("doc", "<i8"), ("variant", "<i8"), ("start", "<i4"), ("end", "<i4")]
)


@dataclass(frozen=True)
class WindowLayout:
    """Layout of windows of ``length`` bytes, of which at least ``lead`` follow the anchor."""

    length: int
    lead: int

    @property
    def reach(self) -> int:
        return self.length - self.lead

    @property
    def before(self) -> int:
        """The byte offset of the anchor in a suffix's context row."""
        return self.reach + -self.reach % 8

    @property
    def width(self) -> int:
        return self.before + self.length + -self.length % 8

    @property
    def anchors_per_window(self) -> float:
        return 2 / (self.reach + 2)


@dataclass(frozen=True)
class Suffixes:
    """Suffix positions and context rows. Each row holds the window bytes around an anchor, zero-padded."""

    layout: WindowLayout
    places: np.ndarray
    contexts: np.ndarray

    @classmethod
    def at_anchors(
        cls,
        layout: WindowLayout,
        data: np.ndarray,
        offsets: np.ndarray,
        segment_spans: np.ndarray,
    ) -> "Suffixes":
        """Extract anchored suffixes from concatenated text segments, given each segment's span in ``segment_spans``."""
        padded = np.zeros(len(data) + layout.width + 8, np.uint8)
        padded[layout.before :][: len(data)] = data
        anchors = _find_anchors(layout, padded[layout.before :], len(data))
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - layout.length + 1] = True
        boundaries = np.flatnonzero(is_boundary)
        segment = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_segment = boundaries[:-1] + layout.length <= offsets[segment + 1]
        first = boundaries[:-1][in_segment]
        last = boundaries[1:][in_segment] - 1
        segment = segment[in_segment]
        anchor = anchors[first].astype(np.intp)

        positions = np.empty(len(anchor), POSITION_DTYPE)
        positions["doc"], positions["variant"] = (
            segment_spans["doc"][segment],
            segment_spans["variant"][segment],
        )
        positions["anchor"] = (
            segment_spans["start"][segment] + anchor - offsets[segment]
        )
        positions["near"], positions["far"] = anchor - last, anchor - first
        column = np.arange(layout.width) - layout.before
        offset = np.arange(layout.reach + 1)[:, None]
        contexts = sliding_window_view(padded, layout.width)[anchor]
        contexts *= (column >= -offset).view(np.uint8)[positions["far"]]
        contexts *= (column < layout.length - offset).view(np.uint8)[positions["near"]]
        return cls(layout, positions, contexts)

    @classmethod
    def take_all(cls, parts: list["Suffixes"]) -> "Suffixes":
        """Concatenate ``parts`` and clear the list to avoid holding the data in memory twice."""
        layout = parts[0].layout
        positions = [part.places for part in parts]
        contexts = [part.contexts for part in parts]
        parts.clear()
        return cls(layout, np.concatenate(positions), np.concatenate(contexts))

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, rows: np.ndarray) -> "Suffixes":
        return Suffixes(self.layout, self.places[rows], self.contexts[rows])

    @property
    def leads(self) -> np.ndarray:
        """The prefix of each suffix, as fixed-width byte strings that NumPy can sort and search."""
        prefixes = self.contexts[:, self.layout.before :][:, : self.layout.lead]
        return np.ascontiguousarray(prefixes).view(f"S{self.layout.lead}").ravel()

    def without_copies(self) -> tuple["Suffixes", np.ndarray]:
        """Deduplicate suffixes with identical windows, keeping the earliest. Also return the duplicates' spans.

        Candidates are grouped by hash and verified byte for byte. A duplicate at the same position
        comes from a duplicate input row, so it is dropped without being reported as a repeat.
        """
        words = self.contexts.view(np.uint64)
        hashes = words @ (
            np.random.default_rng(0).integers(0, 1 << 63, words.shape[1], np.uint64) * 2
            + 1
        )
        _, group_ids, group_sizes = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        rows = np.flatnonzero(group_sizes[group_ids] > 1)
        rows = rows[np.lexsort((*_position(self.places[rows]), hashes[rows]))]
        current = self.places[rows[1:]]
        previous = self.places[rows[:-1]]
        is_duplicate = (current["near"] == previous["near"]) & (
            current["far"] == previous["far"]
        )
        is_duplicate &= (words[rows[1:]] == words[rows[:-1]]).all(axis=1)
        repeats = current[is_duplicate & (current != previous)]
        unique_rows = np.delete(np.arange(len(self)), rows[1:][is_duplicate])
        return self[unique_rows], self._spans(repeats, repeats["near"], repeats["far"])

    def windows(self) -> np.ndarray:
        """Return a mask of the windows each suffix represents, indexed by distance before the anchor."""
        offset = np.arange(self.layout.reach + 1, dtype=np.int16)
        return (self.places["near"][:, None] <= offset) & (
            offset <= self.places["far"][:, None]
        )

    def repeated_windows(self) -> np.ndarray:
        """Return a mask of the ``windows()`` that also occur at an earlier position among these suffixes.

        Suffixes are sorted, and those that share a prefix with a neighbour are sorted again by the
        reversed bytes before the anchor. Two windows at the same offset are equal if every longest
        common prefix (LCP) between them is long enough in both sort orders.
        """
        layout = self.layout
        order = multikey_quicksort(self.contexts[:, layout.before :])
        forward_lcp = common_prefix_lengths(self.contexts[order, layout.before :])
        shares_prefix = (forward_lcp >= layout.lead) | np.roll(
            forward_lcp >= layout.lead, -1
        )
        rows = order[shares_prefix]
        forward_lcp = forward_lcp[shares_prefix]
        candidates = self[rows]

        group_keys = (
            np.cumsum(forward_lcp < layout.lead)
            .astype(">u8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        backward_keys = np.hstack(
            [group_keys, candidates.contexts[:, : layout.before][:, ::-1]]
        )
        backward_order = multikey_quicksort(backward_keys)
        backward_lcp = (
            common_prefix_lengths(backward_keys[backward_order]) - group_keys.shape[1]
        )
        backward_rank = np.argsort(backward_order)

        position_order = np.lexsort(_position(candidates.places))
        is_repeated = np.zeros((len(self), layout.reach + 1), bool)
        for offset, has_window in enumerate(candidates.windows()[position_order].T):
            window_rows = position_order[has_window]
            forward_group = np.cumsum(forward_lcp < layout.length - offset)[window_rows]
            backward_group = np.cumsum(backward_lcp < offset)[
                backward_rank[window_rows]
            ]
            _, earliest = np.unique(
                forward_group << 32 | backward_group, return_index=True
            )
            is_repeated[rows[np.delete(window_rows, earliest)], offset] = True
        return is_repeated

    def spans_of(self, window_mask: np.ndarray) -> np.ndarray:
        """Return the text spans covered by the selected windows."""
        rows, near, far = _find_true_runs(window_mask)
        return self._spans(self.places[rows], near, far)

    def texts_of(self, window_mask: np.ndarray) -> list[bytes]:
        """Return the bytes of each span in ``spans_of(window_mask)``."""
        anchor_offset = self.layout.before
        length = self.layout.length
        runs = zip(*_find_true_runs(window_mask))
        return [
            self.contexts[
                row, anchor_offset - far : anchor_offset - near + length
            ].tobytes()
            for row, near, far in runs
        ]

    def _spans(
        self, positions: np.ndarray, near: np.ndarray, far: np.ndarray
    ) -> np.ndarray:
        start = positions["anchor"] - far
        end = positions["anchor"] - near + self.layout.length
        return np.rec.fromarrays(
            [positions["doc"], positions["variant"], start, end], SPAN_DTYPE
        ).view(np.ndarray)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans. They must cover distinct windows, so that no span contains another."""
    spans = spans[np.lexsort((spans["start"], spans["variant"], spans["doc"]))]
    curr, prev = spans[1:], spans[:-1]
    starts_run = np.ones(len(spans), bool)
    starts_run[1:] = (
        (curr["doc"] != prev["doc"])
        | (curr["variant"] != prev["variant"])
        | (curr["start"] > prev["end"])
    )
    merged = spans[starts_run]
    merged["end"] = spans["end"][np.roll(starts_run, -1)]
    return merged


def _find_anchors(layout: WindowLayout, data: np.ndarray, size: int) -> np.ndarray:
    """Return each window's anchor, using a sliding minimum over hashes with their position in the low bits."""
    ngrams = np.ndarray(size - layout.lead + 1, "<u8", data, strides=1)
    min_hashes = ngrams * np.uint64(
        (GOLDEN_RATIO_64 << 8 * max(0, 8 - layout.lead)) % (1 << 64)
    )
    min_hashes.view("<u4")[::2] = np.arange(len(min_hashes), dtype=np.uint32)
    covered = 0
    while step := min(covered + 1, layout.reach - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes.view("<u4")[::2]


def _position(positions: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return ``np.lexsort`` keys that order positions earliest first."""
    return (
        positions["near"],
        positions["anchor"],
        positions["variant"],
        positions["doc"],
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, first column and last column of each run of true values."""
    rows = np.flatnonzero(mask.any(axis=1))
    row, column = np.nonzero(np.diff(mask[rows], prepend=False, append=False))
    return rows[row[::2]], column[::2], column[1::2] - 1
